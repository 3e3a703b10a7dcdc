"""Ranking and top-per-group operators that keep ties and survive skew.

Spark's ``rank()`` over ``Window.partitionBy(key)`` sorts each whole group in
one task, and over an unpartitioned window it moves every row into a single
partition.  Both break when one key (a department, a customer) holds a large
share of the rows.  The operators here rank *distinct values with their
counts* instead, so a hot group shrinks to the number of distinct values it
holds before any window runs, and then join the rank back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distinct values that one task sorts when ranks cover a whole table.
VALUES_PER_RANGE = 200_000


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order(c: Column, descending: bool, nulls_first: bool) -> Column:
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def extreme_with_ties(df: DataFrame, keys, measure: str, largest: bool = True) -> DataFrame:
    """Rows whose ``measure`` equals the maximum (or minimum) of their group.

    Rows with a NULL key or NULL measure never compete.  All tied rows are
    kept.  The group extreme is a partial aggregate (map-side combined), and
    the join back uses the key *and* the measure, so a hot key is spread over
    many partitions by its measure values instead of landing in one task.
    """
    keys = _names(keys)
    clean = df.filter(F.col(measure).isNotNull())
    for k in keys:
        clean = clean.filter(F.col(k).isNotNull())
    agg = F.max(measure) if largest else F.min(measure)
    best = clean.groupBy(*keys).agg(agg.alias("_best"))
    best = best.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_best")
    cond = [clean[k] == best[f"_k{i}"] for i, k in enumerate(keys)]
    cond.append(clean[measure] == best["_best"])
    out = clean.join(best, cond, "inner")
    return out.drop("_best", *[f"_k{i}" for i in range(len(keys))])


def argmax_with_ties(df: DataFrame, keys, measure: str) -> DataFrame:
    """Every row at its group's maximum ``measure``, ties kept."""
    return extreme_with_ties(df, keys, measure, largest=True)


def argmin_with_ties(df: DataFrame, keys, measure: str) -> DataFrame:
    """Every row at its group's minimum ``measure``, ties kept."""
    return extreme_with_ties(df, keys, measure, largest=False)


def _join_rank_back(df: DataFrame, ranks: DataFrame, cols: list[str], rank_col: str) -> DataFrame:
    renamed = ranks.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(cols)], rank_col)
    cond = [df[c].eqNullSafe(renamed[f"_r{i}"]) for i, c in enumerate(cols)]
    out = df.join(renamed, cond, "inner")
    return out.drop(*[f"_r{i}" for i in range(len(cols))])


def _numeric_key(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def rank_within(df: DataFrame, keys, value: str, descending: bool = True,
                nulls_first: bool = False, rank_col: str = "rank",
                max_rank: int | None = None, values_per_range: int = VALUES_PER_RANGE) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows in the same group strictly ahead.

    Groups are the ``keys`` values, NULL forming its own group; without keys
    the table is one group.  Ties share a rank and leave a gap, exactly like
    SQL ``RANK()``.  With ``max_rank`` only rows ranked at most that are
    returned, and the cut is applied before the join back.

    No task sorts a whole group:

    1. Count rows per group and distinct value (partial aggregation absorbs hot values).
    2. Cut the values into ranges at approximate quantiles, so that each range
       holds about ``values_per_range`` of them over all groups.  NULL is a range of its own.
    3. Within each group's range a window counts the rows strictly ahead; a
       prefix sum over the group's few range totals adds those of other ranges.
    4. Join the rank back to the rows on group and value, NULL matching NULL.

    Building the plan runs eager jobs: the checkpointed counts and their quantiles.
    """
    from pyspark.ml.feature import Bucketizer

    keys = _names(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    key = _numeric_key(F.col(value), df.schema[value].dataType) * F.lit(-1.0 if descending else 1.0)
    counts = counts.withColumn("_key", F.coalesce(key, F.lit(0.0)))

    ranges = counts.count() // values_per_range + 2
    cuts = counts.filter(F.col(value).isNotNull()).approxQuantile("_key", [i / ranges for i in range(1, ranges)], 1.0 / (4 * ranges))
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(counts)
    ranged = ranged.withColumn("_range", F.when(F.col(value).isNull(), -1 if nulls_first else len(splits)).otherwise(F.col("_range").cast("int")))

    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_tot"))
    offsets = totals.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], F.col("_range").alias("_of"),
                            F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_offset"))
    ahead = Window.partitionBy(*keys, "_range").orderBy(_order(F.col(value), descending, nulls_first)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(*keys, value, "_range", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead"))
    same = F.col("_range") == F.col("_of")
    for i, k in enumerate(keys):
        same = same & local[k].eqNullSafe(F.col(f"_o{i}"))
    ranks = local.join(offsets, same).select(*keys, value, (F.col("_offset") + F.col("_ahead") + 1).cast("bigint").alias(rank_col))
    if max_rank is not None:
        ranks = ranks.filter(F.col(rank_col) <= max_rank)
    return _join_rank_back(df, ranks, keys + [value], rank_col)


def rank_global(df: DataFrame, value: str, descending: bool = True, nulls_first: bool = False,
                rank_col: str = "rank", values_per_range: int = VALUES_PER_RANGE) -> DataFrame:
    """Whole-table ``RANK()``; the input is checkpointed, so an expensive one is computed once."""
    return rank_within(df.checkpoint(eager=True), [], value, descending, nulls_first, rank_col, values_per_range=values_per_range)


def top_k_within(df: DataFrame, keys, value: str, k: int, descending: bool = True,
                 nulls_first: bool = False, rank_col: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` in their group; ties at the cut are all kept."""
    return rank_within(df, keys, value, descending, nulls_first, rank_col, max_rank=k)
