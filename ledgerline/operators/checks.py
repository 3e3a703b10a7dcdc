"""Integrity checks that a database would enforce on insert.

Spark's catalog accepts NULLs into NOT NULL Parquet columns and has no key
constraints, so loads run these checks instead.  Each returns the violating
rows (an empty result means the data is valid) and is an ordinary
aggregation or anti join, distributed and map-side combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cells import exceeds_decimal, exceeds_varchar


def check_not_null(df: DataFrame, cols) -> DataFrame:
    """Rows missing any of the required ``cols``."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.filter(cond)


def check_primary_key(df: DataFrame, keys, rows_col: str = "rows") -> DataFrame:
    """Key values that repeat or contain NULL, with their row counts.

    NULL counts as a value when grouping, so all NULL-key rows of the same
    shape form one group.
    """
    keys = list(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows_col))
            .filter((F.col(rows_col) > 1) | any_null))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    p = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    return (child.filter(F.col(child_col).isNotNull())
            .join(p, F.col(child_col) == p["_parent_key"], "left_anti"))


def check_type_bounds(df: DataFrame, varchar: dict | None = None, decimal: dict | None = None) -> DataFrame:
    """Rows with text longer than its VARCHAR(n) or a number too large for its DECIMAL(p,s).

    ``varchar`` maps column -> n and ``decimal`` maps column -> (p, s); text
    columns are tested as written, so this runs before any cast.
    """
    tests = []
    for c, n in (varchar or {}).items():
        tests.append(F.coalesce(exceeds_varchar(F.col(c), n), F.lit(False)))
    for c, (p, s) in (decimal or {}).items():
        tests.append(F.coalesce(exceeds_decimal(F.col(c).cast("string"), p, s), F.lit(False)))
    if not tests:
        return df.limit(0)
    return df.filter(reduce(lambda a, b: a | b, tests))


def duplicate_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Distinct rows stored two or more times (NULL equal to NULL), with the copy count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col)).filter(F.col(copies_col) > 1)
