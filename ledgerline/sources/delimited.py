"""Delimited text in and out: tab-separated order files, padded printouts, reports.

Readers always take a declared schema (no inference pass over the data) and
read permissively: a cell that does not fit its type becomes NULL, a short
row is padded with NULLs and extra cells are dropped.  Writers produce
headerless text where NULL is an empty field and an empty string is ``""``;
surrounding spaces are kept.  ``scan_report`` reads both back as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read headerless tab-separated text, binding cells to ``schema`` by position."""
    reader = spark.read.schema(schema).option("sep", "\t").option("header", "false").option("mode", "PERMISSIVE")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def scan_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file that this module wrote: an empty field is NULL, ``""`` an empty string."""
    # The reader puts its NULL mark into empty fields only; the default mark would also match "".
    return scan_tsv(spark, path, schema, multiLine="true", nullValue="\0")


def scan_padded_text(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read pipe-delimited printouts with a header line; cells trimmed, blanks NULL.

    Without a schema, types are inferred (decimals come back as doubles).
    """
    reader = (spark.read.option("sep", "|").option("header", "true").option("quote", "")
              .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def sink_tsv(df: DataFrame, path: str) -> None:
    """Write headerless tab-separated text, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(sep="\t", header="false", **_WRITE_OPTIONS).csv(path)


def sink_single_file(df: DataFrame, folder: str, file_name: str, order_by) -> str:
    """Write ``df`` sorted by ``order_by`` as one headerless TSV file ``folder/file_name``; returns its path.

    Many tasks each sort and write one range of the order, and the ranges'
    files are then joined in that order.  Where the file system can join files
    in place no data moves; elsewhere their bytes are copied through a small
    buffer, as one plain file has one writer.  The finished file takes the place
    of the earlier one, which stays readable until then.
    """
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    path = lambda *parts: hadoop.fs.Path("/".join(parts))
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    draft, target = f"{folder}/.draft-{uuid.uuid4().hex}", path(folder, file_name)
    sink_tsv(df.orderBy(*order_by), draft)
    parts = sorted(name for f in files.listStatus(path(draft)) if (name := f.getPath().getName()).startswith("part-"))
    joined = path(draft, "joined")
    out = files.create(joined)
    try:
        if not files.hasPathCapability(joined, "fs.capability.paths.concat"):
            for part in parts:
                source = files.open(path(draft, part))
                try:
                    hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
                finally:
                    source.close()
            parts = []
    finally:
        out.close()
    if parts:
        array = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            array[i] = path(draft, part)
        files.concat(joined, array)
    context = hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(hadoop.fs, "Options$Rename"), 1)
    options[0] = getattr(hadoop.fs, "Options$Rename").OVERWRITE
    context.rename(files.makeQualified(joined), files.makeQualified(target), options)
    files.delete(path(draft), True)
    return files.makeQualified(target).toString()
