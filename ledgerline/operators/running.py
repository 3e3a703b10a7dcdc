"""Running totals and exact medians over groups of any size.

A window over a whole group sorts it in one task.  Here the rows are first
dealt into ranges of their order, so a large group is spread over many ranges.
Each range sums its own rows, and a prefix sum over the range totals adds what
lies before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_table


def _on(left: DataFrame, right: DataFrame, names: list[str]):
    """Join condition: equal values in ``names``, NULL matching NULL; on the right they end in an underscore."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[f"{name}_"])
    return condition


def total_before(df: DataFrame, keys: list[str], order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group that come earlier.

    Groups are the values of ``keys``, NULL forming its own group.  Rows follow
    each other by ``order``, ascending with NULLs last.  Rows alike in all keys
    and order columns share a range and come in any order, so count such copies
    first if there can be many.  The ranges are written to the shared folder:
    a range's number must not change when a lost task runs again.
    """
    in_order = [F.col(c).asc_nulls_last() for c in order]
    dealt = df.repartitionByRange(*[F.col(k).asc_nulls_last() for k in keys], *in_order)
    ranged = work_table(dealt.withColumn("_range", F.spark_partition_id()), "running-total")

    before = lambda window: F.coalesce(F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = ranged.groupBy(*keys, "_range").agg(F.sum(amount).alias(amount))
    offsets = totals.select(*[F.col(c).alias(f"{c}_") for c in (*keys, "_range")],
                            before(Window.partitionBy(*keys).orderBy("_range")).alias("_offset"))
    local = ranged.withColumn(name, before(Window.partitionBy(*keys, "_range").orderBy(*in_order)))
    placed = local.join(offsets, _on(local, offsets, [*keys, "_range"]))
    return placed.select(*[F.col(c) for c in df.columns], (F.col(name) + F.col("_offset")).alias(name))


def exact_median(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """One row per group with the exact median of a numeric column; of an even number of rows the mean of the middle two.

    NULL values don't count, and a group without others has no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = total_before(counts, keys, [value], "_n", "_before")
    sizes = placed.groupBy(*[F.col(k).alias(f"{k}_") for k in keys]).agg(F.sum("_n").alias("_size"))
    holds = lambda place: (F.col("_before") <= place) & (place < F.col("_before") + F.col("_n"))
    lower, upper = F.floor((F.col("_size") - 1) / 2), F.floor(F.col("_size") / 2)
    middle = placed.join(sizes, _on(placed, sizes, keys)).where(holds(lower) | holds(upper))
    # One value holds both middle places, or two values hold one each.
    return middle.groupBy(*keys).agg(F.avg(value).alias(name))
