"""Approximate aggregates and sampling, all mergeable and map-side combined.

* Distinct counts use Spark's built-in HyperLogLog sketches
  (``hll_sketch_agg``): each partition builds a small sketch per group and
  only sketches cross the shuffle.  At small cardinalities the sketch keeps
  exact coupons, so counts up to a few hundred come back exact.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary), so a
  department holding a large share of the staff never sorts in one task.
* Heavy hitters are found with an exact partial aggregation: the number of
  groups is bounded by the number of distinct products, and the share
  threshold comes from a scalar subquery rather than a join.
* Sampling is a per-row Bernoulli draw, which gives every stratum the same
  expected fraction with no per-stratum bookkeeping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, keys, value: str, out: str = "estimate", lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per group of ``keys`` (0 if none)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (df.groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("double").alias(out)))


def approx_quantiles(df: DataFrame, keys, value: str, probs, names, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group.

    Each returned quantile is a value of the group; its rank error is at
    most ``1 / accuracy`` of the group size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, weight: str, min_share: float, out: str = "weight") -> DataFrame:
    """Keys whose summed ``weight`` is at least ``min_share`` of the total.

    The total is a scalar subquery over the same rows (NULL keys included in
    the total, excluded from the result).
    """
    total = df.select(F.sum(weight)).scalar()
    per_key = (df.filter(F.col(key).isNotNull()).groupBy(key)
               .agg(F.sum(weight).alias(out)))
    return (per_key.filter(F.col(out) >= F.lit(min_share) * total)
            .select(key, F.col(out).cast("double").alias(out)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a Parquet table independently with probability ``fraction``.

    Every stratum (any grouping of the rows) is sampled at the same
    fraction.  The draw is a hash of the seed and of the row's file name and
    place in the file, so it doesn't depend on how the scan is split.
    ``df`` must come straight from the files, as read.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 40))
    return df.filter(draw < round(fraction * (1 << 40)))
