"""Range (band) joins: match a value to every band whose bounds contain it.

The range test becomes an equi-join: both sides get a bucket number
``floor(value / width)``, each band is repeated once per bucket it spans, and
the exact range test runs within the buckets.  Spark broadcasts the bands when
they are small and shuffles by bucket when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket_width(bands: DataFrame, lo: str, hi: str, target: int) -> float:
    """A bucket width so that an average band spans about ``target`` buckets."""
    row = bands.select(F.avg(F.col(hi) - F.col(lo)).alias("w")).first()
    span = float(row["w"] or 0.0)
    return max(span / max(target, 1), 1.0)


def join_bands(df: DataFrame, bands: DataFrame, value: str, lo: str, hi: str,
               how: str = "inner") -> DataFrame:
    """Join rows to the bands with ``lo <= value <= hi``, comparing exact values.

    A NULL value, a NULL bound or a band with ``lo > hi`` matches nothing.  A value inside two
    overlapping bands matches both.  ``how`` is ``inner``, ``left`` or
    ``left_anti``.  Band columns must not clash with ``df``'s columns.
    """
    bands = bands.filter(F.col(lo) <= F.col(hi))
    cond: Column = (F.col(value) >= F.col(lo)) & (F.col(value) <= F.col(hi))
    width = _bucket_width(bands, lo, hi, target=4)
    b = bands.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col(lo) / width).cast("bigint"),
                                        F.floor(F.col(hi) / width).cast("bigint"))))
    d = df.withColumn("_vbucket", F.floor(F.col(value) / width).cast("bigint"))
    joined = d.join(b, (d["_vbucket"] == b["_bucket"]) & cond, how)
    return joined.drop("_vbucket", "_bucket")


def overlapping_pairs(bands: DataFrame, key: str, lo: str, hi: str) -> DataFrame:
    """Pairs of bands ``a < b`` (by ``key``) whose inclusive ranges share a value.

    Returns ``<key>_a, <key>_b, overlap_from, overlap_to``.  Bands with a
    NULL bound or with ``lo > hi`` are ignored.
    """
    clean = bands.filter(F.col(lo) <= F.col(hi)).select(key, lo, hi)
    a = clean.select(*[F.col(c).alias(f"{c}_a") for c in (key, lo, hi)])
    b = clean.select(*[F.col(c).alias(f"{c}_b") for c in (key, lo, hi)])
    overlap = ((F.col(f"{key}_a") < F.col(f"{key}_b"))
               & (F.col(f"{lo}_a") <= F.col(f"{hi}_b")) & (F.col(f"{lo}_b") <= F.col(f"{hi}_a")))
    width = _bucket_width(clean, lo, hi, target=4)

    def spread(side: DataFrame, s: str) -> DataFrame:
        return side.withColumn("_bucket", F.explode(F.sequence(
            F.floor(F.col(f"{lo}_{s}") / width).cast("bigint"),
            F.floor(F.col(f"{hi}_{s}") / width).cast("bigint"))))

    # A pair shares several buckets; keep it only in the first shared one.
    first_shared = F.greatest(F.floor(F.col(f"{lo}_a") / width), F.floor(F.col(f"{lo}_b") / width)).cast("bigint")
    sa, sb = spread(a, "a"), spread(b, "b")
    pairs = sa.join(sb, (sa["_bucket"] == sb["_bucket"]) & overlap, "inner") \
        .filter(sa["_bucket"] == first_shared).drop("_bucket")
    return pairs.select(F.col(f"{key}_a"), F.col(f"{key}_b"),
                        F.greatest(f"{lo}_a", f"{lo}_b").alias("overlap_from"),
                        F.least(f"{hi}_a", f"{hi}_b").alias("overlap_to"))
