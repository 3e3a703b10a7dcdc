"""Declared schemas of the retail and workforce tables, and a reader for them.

Tables are read with their declared schema rather than an inferred one, so a
job fails fast on a drifted export instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOPPERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("joinDate", T.DateType()),
    T.StructField("status", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("numberOfProducts", T.IntegerType()),
])

PURCHASES = T.StructType([
    T.StructField("customerID", T.LongType()),
    T.StructField("orderID", T.LongType()),
    T.StructField("productID", T.LongType()),
    T.StructField("numberOfProduct", T.IntegerType()),
    T.StructField("orderDate", T.DateType()),
    T.StructField("status", T.StringType()),
])

ORDER_FEED = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("dep_id", T.LongType()),
    T.StructField("dep_name", T.StringType()),
    T.StructField("dep_location", T.StringType()),
])

STAFF = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("emp_name", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("salary", T.DecimalType(10, 2)),
    T.StructField("commission", T.DecimalType(7, 2)),
    T.StructField("dep_id", T.LongType()),
])

PAY_BANDS = T.StructType([
    T.StructField("grade", T.LongType()),
    T.StructField("min_salary", T.IntegerType()),
    T.StructField("max_salary", T.IntegerType()),
])

ROSTER_SHEETS = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("printed_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "catalog": CATALOG,
    "purchases": PURCHASES,
    "order_feed": ORDER_FEED,
    "departments": DEPARTMENTS,
    "staff": STAFF,
    "pay_bands": PAY_BANDS,
    "roster_sheets": ROSTER_SHEETS,
}

# Text-length limits the workforce database declares (VARCHAR(n)).
VARCHAR_LIMITS = {
    "dep_name": 20,
    "dep_location": 15,
    "emp_name": 15,
    "job_name": 10,
}

# Decimal types the workforce database declares, as (precision, scale).
DECIMAL_LIMITS = {
    "salary": (10, 2),
    "commission": (7, 2),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
