"""Leaderboards: stacking dimensions, shares of total, ranks, top-n and rank pivots.

Shares are computed before the top-n cut, from group totals that are aggregated
separately and joined back; the rank window then carries only ``row_number`` and a
``rank <= n`` filter, which Spark turns into a ``WindowGroupLimit``: each map task
keeps only its local top n per group before the shuffle, so a group with millions
of values never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import ratio


def stack_dimensions(
    df: DataFrame,
    dims: dict[str, Column],
    measures: list[str],
    drop_null: tuple[str, ...] = (),
    type_col: str = "dimension_type",
    value_col: str = "dimension_value",
) -> DataFrame:
    """Turn one column per dimension into (type, value, measures) rows, in one scan.

    ``dims`` maps each dimension type to the string expression of its value. Rows
    whose value is NULL are dropped only for the types in ``drop_null``.
    """
    pairs = F.array(
        *[F.struct(F.lit(name).alias(type_col), c.cast("string").alias(value_col)) for name, c in dims.items()]
    )
    # explode keeps the measures as pass-through columns, so a second use of the
    # same stacked rows (a total joined back) plans identically and Spark can reuse
    # its shuffle instead of scanning the input again.
    long = df.select(F.explode(pairs).alias("_d"), *measures).select(
        F.col(f"_d.{type_col}").alias(type_col), F.col(f"_d.{value_col}").alias(value_col), *measures
    )
    if drop_null:
        keep = F.col(value_col).isNotNull() | ~F.col(type_col).isin(*drop_null)
        long = long.where(keep)
    return long


def with_group_share(
    df: DataFrame,
    partition: list[str],
    value: str,
    out: str = "share",
    total_out: str | None = None,
    method: str = "join",
) -> DataFrame:
    """Attach ``value / total of its group`` as a double, NULL when the total is 0 or NULL.

    ``method='join'``: the totals are a separate aggregate joined back on the group
    keys, so no window has to hold a whole group. The join is null-safe: a NULL key
    is its own group, and no ``IS NOT NULL`` filter is inferred into one branch only,
    so both uses of ``df`` plan identically and Spark reuses its shuffle instead of
    reading the input twice (as long as both branches need the same columns of
    ``df``).

    ``method='window'``: a sum over a window of the group, for already aggregated
    rows whose groups are bounded; ``df`` is read once even when the totals would
    need fewer of its columns than the rest of the plan.
    """
    if method not in ("join", "window"):
        raise ValueError(f"unknown method {method!r}")
    if method == "window" and partition:
        joined = df.withColumn("_group_total", F.sum(value).over(Window.partitionBy(*partition)))
    elif not partition:
        joined = df.withColumn("_group_total", df.agg(F.sum(value)).scalar())
    else:
        totals = df.groupBy(*partition).agg(F.sum(value).alias("_group_total"))
        t = totals.select(*[F.col(k).alias(f"_t_{k}") for k in partition], "_group_total")
        cond = [df[k].eqNullSafe(t[f"_t_{k}"]) for k in partition]
        joined = df.join(t, cond, "left").drop(*[f"_t_{k}" for k in partition])
    joined = joined.withColumn(out, ratio(F.col(value), F.col("_group_total")))
    if total_out:
        return joined.withColumnRenamed("_group_total", total_out)
    return joined.drop("_group_total")


def rank_column(partition: list[str], value: str, tiebreak: str) -> Column:
    """Dense 1, 2, 3 ranks by ``value`` descending (NULL last), ties by ``tiebreak`` ascending."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last(), F.col(tiebreak).asc_nulls_first())
    return F.row_number().over(w)


def top_n_per_group(
    df: DataFrame, partition: list[str], value: str, tiebreak: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep ranks 1 to ``n`` of each group (see ``rank_column``)."""
    return df.withColumn(rank_col, rank_column(partition, value, tiebreak)).where(F.col(rank_col) <= n)


def pivot_by_rank(
    ranked: DataFrame,
    rank_col: str,
    type_col: str,
    cells: list[tuple[str, str, str]],
) -> DataFrame:
    """Long to wide: one row per rank; ``cells`` lists (output name, dimension type, source column)."""
    aggs = [F.max(F.when(F.col(type_col) == F.lit(t), F.col(src))).alias(name) for name, t, src in cells]
    return ranked.groupBy(rank_col).agg(*aggs)
