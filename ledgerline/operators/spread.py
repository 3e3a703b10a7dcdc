"""Keep the memory of a grouping task small on large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` to as many partitions as ``spark.sql.shuffle.partitions`` says.

    A task that reads a table holds a group for nearly every row if few rows
    share their keys, and adaptive execution joins partitions until there is
    about one to a core.  Both make a task's memory follow the table's size.
    Spark keeps a stated number of partitions, and grouping by ``keys`` (or by
    them and more) then needs no further exchange.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
