"""Full outer reconciliation of two aggregates that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: list[tuple[str, str, str]],
    left_measures: dict[str, object],
    right_measures: dict[str, object],
) -> DataFrame:
    """Full outer join on plain equality; keys come from whichever side exists.

    ``keys`` lists (output name, left column, right column). Plain ``=`` means a NULL
    key never matches, so a NULL key present on both sides gives two rows.
    ``*_measures`` map each measure column to the value used when its side is absent.
    Both inputs are aggregates keyed on the join keys, so each key occurs at most once
    per side; the join reuses the aggregates' hash partitioning.
    """
    lcols = [c for _, c, _ in keys]
    rcols = [c for _, _, c in keys]
    lft = left.select(*[F.col(c).alias(f"_l_{c}") for c in lcols], *left_measures)
    rgt = right.select(*[F.col(c).alias(f"_r_{c}") for c in rcols], *right_measures)
    cond = [lft[f"_l_{lc}"] == rgt[f"_r_{rc}"] for lc, rc in zip(lcols, rcols)]
    joined = lft.join(rgt, cond, "full")
    out = [F.coalesce(F.col(f"_l_{lc}"), F.col(f"_r_{rc}")).alias(name) for name, lc, rc in keys]
    out += [F.coalesce(F.col(m), F.lit(d)).alias(m) for m, d in left_measures.items()]
    out += [F.coalesce(F.col(m), F.lit(d)).alias(m) for m, d in right_measures.items()]
    return joined.select(*out)
