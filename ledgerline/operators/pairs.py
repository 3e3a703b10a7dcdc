"""Counting pairs of items that occur together in the same basket.

A pair's count is the number of distinct baskets holding both items.  The
work is a self-join on the basket id, made safe for very large baskets:

1. Items are de-duplicated per basket, and items found in fewer than
   ``min_baskets`` baskets are dropped first (a pair can never be more
   frequent than its rarer item).
2. A basket with ``k`` items is cut into ``S = ceil(k / block)`` blocks by
   hashing the item.  Each row is copied to the ``S`` block pairs it belongs
   to, and the self-join runs on (basket, block pair).  A huge basket is
   therefore spread over about ``S^2 / 2`` join keys of at most
   ``2 * block`` rows each, instead of producing all its pairs in one task.
   Ordinary baskets have ``S = 1`` and join exactly once.
3. Pair counts are summed with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.spread import spread

DEFAULT_BLOCK = 2_000


def co_occurring_pairs(df: DataFrame, basket: str, item: str, min_baskets: int = 2,
                       block: int = DEFAULT_BLOCK, out=("item_a", "item_b", "baskets")) -> DataFrame:
    """(item_a, item_b, baskets) for item pairs a < b found together in >= ``min_baskets`` baskets."""
    items = df.filter(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(basket, item)
    items = spread(items, basket, item).distinct()
    support = items.groupBy(F.col(item).alias("_it")).agg(F.count(F.lit(1)).alias("_s")) \
        .filter(F.col("_s") >= min_baskets)
    items = spread(items.join(support, items[item] == support["_it"], "left_semi"), basket)
    sizes = items.groupBy(F.col(basket).alias("_bk")).agg(F.count(F.lit(1)).alias("_k"))
    sized = items.join(sizes, items[basket] == sizes["_bk"]).select(
        basket, item, F.ceil(F.col("_k") / F.lit(block)).cast("int").alias("_nb"))
    blocked = sized.withColumn("_b", F.pmod(F.xxhash64(F.col(item)), F.col("_nb")).cast("int"))
    copies = blocked.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).select(
        basket, item, "_b", F.least("_b", "_j").alias("_lo"), F.greatest("_b", "_j").alias("_hi"))
    copies = spread(copies, basket, "_lo", "_hi")
    left = copies.select(*[F.col(c).alias(f"l{c}") for c in (basket, item, "_b", "_lo", "_hi")])
    right = copies.select(*[F.col(c).alias(f"r{c}") for c in (basket, item, "_b", "_lo", "_hi")])
    same_key = ((left[f"l{basket}"] == right[f"r{basket}"]) & (left["l_lo"] == right["r_lo"])
                & (left["l_hi"] == right["r_hi"]))
    this_pair = (((left["l_b"] == left["l_lo"]) & (right["r_b"] == left["l_hi"]))
                 | ((left["l_b"] == left["l_hi"]) & (right["r_b"] == left["l_lo"])))
    pairs = left.join(right, same_key & (left[f"l{item}"] < right[f"r{item}"]) & this_pair, "inner")
    a, b, n = out
    return (pairs.groupBy(F.col(f"l{item}").alias(a), F.col(f"r{item}").alias(b))
            .agg(F.count(F.lit(1)).alias(n))
            .filter(F.col(n) >= min_baskets))
