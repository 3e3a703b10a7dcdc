"""ledgerline: retail and workforce analytics as Spark DataFrame jobs.

Every query is a plain function from DataFrames to a lazy DataFrame built
from Spark's built-in operators, so Catalyst prunes columns, pushes filters
into the Parquet scan and picks join strategies at run time.  The caller owns
the SparkSession; nothing here collects rows to the driver.

Packages:

* ``sources``    declared schemas, table and delimited-text readers and writers
* ``functions``  column expressions: strict cell parsing, dates
* ``operators``  reusable relational building blocks (ranking with ties,
                 integrity checks, hierarchy walks, sketches, pair counting)
* ``plans``      the retail, workforce, order-feed and roster queries
* ``jobs``       whole jobs that write tables or report files
* ``streaming``  Structured Streaming versions of the order-feed queries
* ``runs``       one ``(spark, folder)`` entry point per query
"""

__version__ = "0.1.0"
