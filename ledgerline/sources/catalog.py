"""Typed tables in Spark's catalog: create, load, scan and drop.

``insertInto`` binds columns by position and Spark's INSERT refuses implicit
text-to-date or text-to-decimal conversion, so :func:`insert_rows` selects
the table's columns by name and casts each one to the table's type first.
Run the checks in :mod:`ledgerline.operators.checks` before loading: the
catalog itself enforces no keys or references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table(spark: SparkSession, name: str, columns_ddl: str, location: str | None = None) -> None:
    """Create a Parquet table unless it exists (``columns_ddl`` like 'id BIGINT NOT NULL, name VARCHAR(20)')."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet{where}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists (an external table's files stay in place)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def scan_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Read a catalog table, optionally under an alias for self-joins."""
    df = spark.table(name)
    return df.alias(alias) if alias else df


def insert_rows(df: DataFrame, name: str, overwrite: bool = False, strict: bool = True) -> None:
    """Append (or overwrite) rows into table ``name``, matching columns by name.

    Each column is cast to the table's type: with ``strict`` a value that
    does not convert fails the load; otherwise it becomes NULL.
    """
    target = df.sparkSession.table(name).schema
    cols = []
    for field in target.fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append((c.cast(field.dataType) if strict else c.try_cast(field.dataType)).alias(field.name))
    df.select(*cols).write.insertInto(name, overwrite=overwrite)
