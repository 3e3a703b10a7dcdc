"""Printouts as text files: one file per sheet, its values in the names of its folders.

A sheet lies at ``sheet_id=<n>/sheet_name=<name>/printed_at=<time>/``.  Spark
reads large files in blocks, so a line's number is its place in its block plus
the lines in the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import work_table

SHEET = "sheet_id bigint, sheet_name string, printed_at timestamp_ntz"


def scan_printouts(spark: SparkSession, folder: str) -> DataFrame:
    """sheet_id, sheet_name, printed_at, line_no (from 1) and line of every line in the files below ``folder``."""
    text = spark.read.schema(f"line string, {SHEET}").text(folder)
    # The order of a block's lines is only known while it is read: keep it.
    lines = work_table(text.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                   F.monotonically_increasing_id().alias("seq")), "printouts")
    blocks = lines.groupBy("file", "block").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["file", "block"]).select("sheet_id", "sheet_name", "printed_at", (F.col("seq") + F.col("shift")).cast("int").alias("line_no"), "line")
