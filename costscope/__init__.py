"""costscope: metered-usage cost analytics on Spark.

Prices billing records at the list price in force when each record started, and
builds cost reports, audits, adoption metrics and incremental or streaming loads
from three tables: billing records, a list-price history and the assistant's
interaction log. Everything is a lazy Spark DataFrame plan built from built-in
functions; ``costscope.jobs`` runs them over a folder of Parquet tables.
"""

from costscope.scope import Scope

__version__ = "0.1.0"
__all__ = ["Scope"]
