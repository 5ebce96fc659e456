"""Reference SQL for the queries whose result can be stated in plain SQL.

Each ``<query>.sql`` file in this folder states, in DuckDB's dialect over views
named after the three tables, what the Spark plan of the same name returns. The
tests run both and compare. Parameters are ``$name`` placeholders; ``as_of`` left
unset means the latest ``usage_date`` in the billing table, as in ``costscope.jobs``.
"""

from __future__ import annotations

import datetime as dt
import inspect
from importlib import resources
from string import Template

LATEST_USAGE_DATE = "(SELECT max(usage_date) FROM billing_usage)"
LATEST_PRICE_CHANGE = "(SELECT max(price_start_time) FROM list_prices)"

DEFAULTS = {
    "days": 30,
    "product": "ASSISTANT",
    "workspace_id": None,
    "n": 15,
    "baseline_days": 7,
    "code_surface": "CODE",
}


def sql_literal(value) -> str:
    """A DuckDB literal for a Python value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        stamp = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        return f"TIMESTAMPTZ '{stamp.isoformat()}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    text = str(value).replace("'", "''")
    return f"'{text}'"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def job_defaults(name: str) -> dict:
    """Default parameters of the job of the same name in ``costscope.jobs``."""
    from costscope import jobs

    fn = getattr(jobs, name, None)
    if fn is None:
        return {}
    return {
        k: p.default
        for k, p in inspect.signature(fn).parameters.items()
        if p.default is not inspect.Parameter.empty
    }


def reference_sql(name: str, **params) -> str:
    """The reference SQL of query ``name``, with the job's defaults unless overridden.

    ``as_of`` and ``cutoff`` left unset mean the latest usage date, and ``at`` left
    unset means the latest price change, as in the jobs.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    values = {**DEFAULTS, **job_defaults(name), **params}
    filled = {k: sql_literal(v) for k, v in values.items()}
    for key in ("as_of", "cutoff"):
        if values.get(key) is None:
            filled[key] = LATEST_USAGE_DATE
    if values.get("at") is None:
        filled["at"] = LATEST_PRICE_CHANGE
    return Template(text).substitute(filled)
