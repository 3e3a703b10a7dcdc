"""The favourite-product report job: three inputs in, one sorted TSV file out.

Reads shoppers, catalog and order lines with their declared schemas (Parquet
tables or headerless TSV exports), picks each shopper's favourite products
by delivered units or by delivered spend, and publishes one headerless
tab-separated file sorted by customer id and product name (NULLs first).
A rerun replaces the earlier report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import retail
from ledgerline.sources.delimited import scan_report, scan_tsv, sink_single_file
from ledgerline.sources.tables import CATALOG, PURCHASES, SHOPPERS

REPORT_FILE = "favorite_product.tsv"

# The report holds exactly the rows of the favourites queries.
FAVORITE_PRODUCT_REPORT_SQL = retail.FAVORITE_BY_QUANTITY_SQL
FAVORITE_PRODUCT_REPORT_BY_SPEND_SQL = retail.FAVORITE_BY_SPEND_SQL

REPORT = T.StructType([
    T.StructField("customerID", T.LongType()),
    T.StructField("customerName", T.StringType()),
    T.StructField("productName", T.StringType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "tsv":
        return scan_tsv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def favorite_report_job(spark: SparkSession, shoppers_path: str, catalog_path: str, purchases_path: str,
                        output_folder: str, by: str = "quantity", fmt: str = "parquet") -> str:
    """Run the report and return the path of the written file."""
    shoppers = _read(spark, shoppers_path, SHOPPERS, fmt)
    catalog = _read(spark, catalog_path, CATALOG, fmt)
    purchases = _read(spark, purchases_path, PURCHASES, fmt)
    if by == "quantity":
        favorites = retail.favorite_by_quantity(shoppers, catalog, purchases)
    elif by == "spend":
        favorites = retail.favorite_by_spend(shoppers, catalog, purchases)
    else:
        raise ValueError(f"unknown ranking {by!r}: use 'quantity' or 'spend'")
    order = [F.col("customerID").asc_nulls_first(), F.col("productName").asc_nulls_first()]
    return sink_single_file(favorites, output_folder, REPORT_FILE, order)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a published report file back with its declared schema."""
    return scan_report(spark, path, REPORT)
