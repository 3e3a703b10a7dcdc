"""Order-feed queries: raw tab-separated order lines as they land in files.

Each ``order_feed`` row is one line of a landed file.  A line is parsed
permissively with the declared order schema: cells bind by position, an
empty cell is NULL, and a cell that is not a valid value for its type becomes
NULL and marks the line ``malformed``.  Parsing is pure column expressions,
so it runs inside the scan's code-generated stage with no Python.

Validity rules:

* One trailing carriage return is removed first; a line empty after that is
  not an order line at all.
* Integers are an optional '-' and ASCII digits that fit the type; padded or
  decimal-looking cells ('12x', '17.0', ' 12') are invalid.
* Dates are existing ``yyyy-MM-dd`` days.
* ``status`` is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cells import (blank_to_null, date_value, int_value, invalid, long_value, split_cells,
                                        with_computed)

ORDER_COLUMNS = ["customerID", "orderID", "productID", "numberOfProduct", "orderDate", "status"]
FEED_KEY = ["file_name", "line_no", "received_at"]


def _strip_cr(line) -> F.Column:
    return F.regexp_replace(line, r"\r\z", "")


def classify_lines(feed: DataFrame) -> DataFrame:
    """Every feed row with its typed cells, ``malformed`` and the first failure reason.

    ``reason`` is NULL for a good line, else 'empty', 'cell_count' or
    'bad_value' (first matching, in that order).
    """
    rows = with_computed(feed, "_text", _strip_cr(F.col("line")))
    rows = with_computed(rows, "_cells", split_cells(F.col("_text"), "\t"))
    text, cells = F.col("_text"), F.col("_cells")
    raw = [blank_to_null(F.try_element_at(cells, F.lit(i + 1))) for i in range(6)]
    converters = [long_value, long_value, long_value, int_value, date_value]
    rows = with_computed(rows, "_typed", F.struct(*[conv(r).alias(c) for conv, r, c
                                                    in zip(converters, raw, ORDER_COLUMNS)]))
    typed = [F.col(f"_typed.{c}") for c in ORDER_COLUMNS[:5]] + [raw[5]]
    bad_value = invalid(raw[0], typed[0])
    for r, t in zip(raw[1:5], typed[1:5]):
        bad_value = bad_value | invalid(r, t)
    wrong_count = F.size(cells) != 6
    empty = text == ""
    reason = (F.when(empty, F.lit("empty"))
              .when(wrong_count, F.lit("cell_count"))
              .when(bad_value, F.lit("bad_value")))
    return rows.select(*FEED_KEY, "line",
                       *[t.alias(c) for t, c in zip(typed, ORDER_COLUMNS)],
                       (wrong_count | bad_value).alias("malformed"),
                       reason.alias("reason"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed order lines, one per non-empty feed line, with ``malformed``."""
    return (classify_lines(feed).filter(F.col("reason").isNull() | (F.col("reason") != "empty"))
            .select(*FEED_KEY, *ORDER_COLUMNS, "malformed"))


def bad_lines(feed: DataFrame) -> DataFrame:
    """Quarantine: lines that cannot be loaded as typed order lines, with the reason."""
    return (classify_lines(feed).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "received_at", "reason", "line"))


def good_lines(feed: DataFrame) -> DataFrame:
    """Parsed lines that are not malformed, without the flag."""
    return parse_feed(feed).filter(~F.col("malformed")).drop("malformed")


def dedupe_lines(feed: DataFrame) -> DataFrame:
    """Distinct typed order lines, with first arrival and number of copies."""
    return (good_lines(feed).groupBy(*ORDER_COLUMNS)
            .agg(F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("copies")))


def latest_per_key(lines: DataFrame) -> DataFrame:
    """One line per (orderID, productID): latest received_at, then file_name, then line_no.

    ``max`` over a struct is an ordinary partial aggregate, so a hot key is
    combined map-side instead of being sorted in one task as a window would.
    The winner does not depend on the order the lines arrive in.
    """
    keyed = lines.filter(F.col("orderID").isNotNull() & F.col("productID").isNotNull())
    best = keyed.groupBy("orderID", "productID").agg(F.max(F.struct(
        "received_at", "file_name", "line_no", "customerID", "numberOfProduct", "orderDate", "status")).alias("w"))
    return best.select("orderID", "productID", "w.customerID", "w.numberOfProduct", "w.orderDate",
                       "w.status", "w.received_at", "w.file_name", "w.line_no")


def merge_feed(feed: DataFrame) -> DataFrame:
    """Current order-line state keyed by (orderID, productID), latest arrival winning."""
    return latest_per_key(good_lines(feed))


def late_lines(feed: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Lines that landed more than ``lateness_days`` after their order date, or before it."""
    parsed = parse_feed(feed).filter(F.col("orderDate").isNotNull())
    lag = F.datediff(F.to_date("received_at"), F.col("orderDate"))
    kind = F.when(lag > lateness_days, F.lit("late")).when(lag < 0, F.lit("early"))
    return (parsed.select("file_name", "line_no", "orderID", "orderDate", "received_at",
                          lag.alias("lag_days"), kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def file_summary(feed: DataFrame) -> DataFrame:
    """Per landed file: line counts by outcome and the order-date range of good lines."""
    c = classify_lines(feed)
    good = F.col("reason").isNull()
    return (c.groupBy("file_name")
            .agg(F.max("received_at").alias("received_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(good, F.lit(1))).alias("good"),
                 F.count(F.when(~good, F.lit(1))).alias("bad"),
                 F.min(F.when(good, F.col("orderDate"))).alias("min_order_date"),
                 F.max(F.when(good, F.col("orderDate"))).alias("max_order_date")))


def on_time(arrival: str, order_date: str, lateness_days: int) -> F.Column:
    """True when ``arrival`` is before the start of ``order_date + 1 + lateness_days``."""
    deadline = F.date_add(F.col(order_date), 1 + lateness_days).cast("timestamp_ntz")
    return F.col(arrival).cast("timestamp_ntz") < deadline


def daily_units(deduped: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Delivered units per order day from distinct lines, counting only on-time arrivals."""
    rows = deduped.filter((F.col("status") == "delivered") & F.col("orderDate").isNotNull())
    ok = on_time("first_received_at", "orderDate", lateness_days)
    return (rows.groupBy("orderDate")
            .agg(F.sum(F.when(ok, F.col("numberOfProduct"))).cast("bigint").alias("units"),
                 F.count(F.when(ok, F.lit(1))).alias("lines"),
                 F.count(F.when(~ok, F.lit(1))).alias("late_lines")))


def units_by_arrival_day(deduped: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Delivered units and lines that arrived on each day, on time and late; each distinct line counts at its first arrival."""
    rows = deduped.filter((F.col("status") == "delivered") & F.col("orderDate").isNotNull())
    ok = on_time("first_received_at", "orderDate", lateness_days)
    sides = (("on_time", ok), ("late", ~ok))
    return rows.groupBy(F.to_date("first_received_at").alias("arrival_day")).agg(
        *[F.sum(F.when(side, F.col("numberOfProduct"))).cast("bigint").alias(f"{name}_units") for name, side in sides],
        *[F.count(F.when(side, F.lit(1))).alias(f"{name}_lines") for name, side in sides])


def reconcile_units(loaded: DataFrame, purchases: DataFrame) -> DataFrame:
    """Delivered units per order day in the loaded feed and in purchases, and how far they are apart.

    NULL is a day of its own, and days that only one side has are kept, so each
    column adds up to its side's total.
    """
    units, none = F.col("numberOfProduct").cast("bigint"), F.lit(0).cast("bigint")
    sides = [side.filter(F.col("status") == "delivered").select("orderDate", a.alias("feed_units"), b.alias("purchase_units"))
             for side, a, b in ((loaded, units, none), (purchases, none, units))]
    days = sides[0].union(sides[1]).groupBy("orderDate").agg(
        *[F.coalesce(F.sum(c), none).alias(c) for c in ("feed_units", "purchase_units")])
    return days.withColumn("difference", F.col("feed_units") - F.col("purchase_units"))


_PARSE_CTE = r"""
f AS (
  SELECT received_at, file_name, line_no, line,
         regexp_replace(line, chr(13) || '$', '') AS text
  FROM order_feed
), s AS (
  SELECT *, string_split(text, chr(9)) AS cells FROM f
), c AS (
  SELECT *, NULLIF(cells[1], '') AS c1, NULLIF(cells[2], '') AS c2, NULLIF(cells[3], '') AS c3,
         NULLIF(cells[4], '') AS c4, NULLIF(cells[5], '') AS c5, NULLIF(cells[6], '') AS c6
  FROM s
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(c1, '-?[0-9]+') THEN TRY_CAST(c1 AS BIGINT) END AS customerID,
    CASE WHEN regexp_full_match(c2, '-?[0-9]+') THEN TRY_CAST(c2 AS BIGINT) END AS orderID,
    CASE WHEN regexp_full_match(c3, '-?[0-9]+') THEN TRY_CAST(c3 AS BIGINT) END AS productID,
    CASE WHEN regexp_full_match(c4, '-?[0-9]+') THEN TRY_CAST(c4 AS INTEGER) END AS numberOfProduct,
    CASE WHEN regexp_full_match(c5, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c5 AS DATE) END AS orderDate,
    c6 AS status
  FROM c
), p AS (
  SELECT *,
    len(cells) <> 6 AS wrong_count,
    (c1 IS NOT NULL AND customerID IS NULL) OR (c2 IS NOT NULL AND orderID IS NULL)
      OR (c3 IS NOT NULL AND productID IS NULL) OR (c4 IS NOT NULL AND numberOfProduct IS NULL)
      OR (c5 IS NOT NULL AND orderDate IS NULL) AS bad_value
  FROM t
)"""

ORDER_FEED_PARSE_SQL = f"""
WITH {_PARSE_CTE}
SELECT file_name, line_no, received_at, customerID, orderID, productID, numberOfProduct, orderDate, status,
       (wrong_count OR bad_value) AS malformed
FROM p WHERE text <> ''
"""

ORDER_FEED_BAD_LINES_SQL = f"""
WITH {_PARSE_CTE}
SELECT file_name, line_no, received_at,
       CASE WHEN text = '' THEN 'empty' WHEN wrong_count THEN 'cell_count' ELSE 'bad_value' END AS reason,
       line
FROM p WHERE text = '' OR wrong_count OR bad_value
"""

ORDER_FEED_DEDUPE_SQL = f"""
WITH {_PARSE_CTE}
SELECT customerID, orderID, productID, numberOfProduct, orderDate, status,
       MIN(received_at) AS first_received_at, COUNT(*) AS copies
FROM p WHERE text <> '' AND NOT (wrong_count OR bad_value)
GROUP BY customerID, orderID, productID, numberOfProduct, orderDate, status
"""

ORDER_FEED_MERGE_SQL = f"""
WITH {_PARSE_CTE}, g AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY orderID, productID
                               ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
  FROM p
  WHERE text <> '' AND NOT (wrong_count OR bad_value) AND orderID IS NOT NULL AND productID IS NOT NULL
)
SELECT orderID, productID, customerID, numberOfProduct, orderDate, status, received_at, file_name, line_no
FROM g WHERE rn = 1
"""

ORDER_FEED_LATE_LINES_SQL = f"""
WITH {_PARSE_CTE}, l AS (
  SELECT file_name, line_no, orderID, orderDate, received_at,
         CAST(CAST(received_at AS DATE) - orderDate AS INTEGER) AS lag_days
  FROM p WHERE text <> '' AND orderDate IS NOT NULL
)
SELECT *, CASE WHEN lag_days > 7 THEN 'late' ELSE 'early' END AS kind
FROM l WHERE lag_days > 7 OR lag_days < 0
"""

ORDER_FEED_FILE_SUMMARY_SQL = f"""
WITH {_PARSE_CTE}, k AS (
  SELECT *, NOT (text = '' OR wrong_count OR bad_value) AS good FROM p
)
SELECT file_name, MAX(received_at) AS received_at, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE good) AS good, COUNT(*) FILTER (WHERE NOT good) AS bad,
       MIN(orderDate) FILTER (WHERE good) AS min_order_date,
       MAX(orderDate) FILTER (WHERE good) AS max_order_date
FROM k GROUP BY file_name
"""

ORDER_FEED_DAILY_UNITS_SQL = f"""
WITH {_PARSE_CTE}, d AS (
  SELECT customerID, orderID, productID, numberOfProduct, orderDate, status,
         MIN(received_at) AS first_received_at
  FROM p WHERE text <> '' AND NOT (wrong_count OR bad_value)
  GROUP BY customerID, orderID, productID, numberOfProduct, orderDate, status
), k AS (
  SELECT *, first_received_at < CAST(orderDate + INTERVAL 8 DAY AS TIMESTAMP) AS ok
  FROM d WHERE status = 'delivered' AND orderDate IS NOT NULL
)
SELECT orderDate, CAST(SUM(numberOfProduct) FILTER (WHERE ok) AS BIGINT) AS units,
       COUNT(*) FILTER (WHERE ok) AS lines, COUNT(*) FILTER (WHERE NOT ok) AS late_lines
FROM k GROUP BY orderDate
"""

UNITS_BY_ARRIVAL_DAY_SQL = f"""
WITH d AS ({ORDER_FEED_DEDUPE_SQL}), k AS (
  SELECT *, first_received_at < CAST(orderDate + INTERVAL 8 DAY AS TIMESTAMP) AS ok
  FROM d WHERE status = 'delivered' AND orderDate IS NOT NULL
)
SELECT CAST(first_received_at AS DATE) AS arrival_day,
       CAST(SUM(numberOfProduct) FILTER (WHERE ok) AS BIGINT) AS on_time_units,
       CAST(SUM(numberOfProduct) FILTER (WHERE NOT ok) AS BIGINT) AS late_units,
       COUNT(*) FILTER (WHERE ok) AS on_time_lines, COUNT(*) FILTER (WHERE NOT ok) AS late_lines
FROM k GROUP BY ALL
"""

ORDER_FEED_STREAM_TOTALS_SQL = f"""
WITH m AS ({ORDER_FEED_MERGE_SQL})
SELECT customerID, productID, CAST(SUM(numberOfProduct) AS BIGINT) AS sum_num
FROM m WHERE status = 'delivered' GROUP BY customerID, productID
"""

ORDER_FEED_STREAM_FAVORITES_SQL = f"""
WITH m AS ({ORDER_FEED_MERGE_SQL}), t AS (
  SELECT customerID, productID, SUM(numberOfProduct) AS units
  FROM m WHERE status = 'delivered' AND customerID IS NOT NULL
  GROUP BY customerID, productID HAVING SUM(numberOfProduct) IS NOT NULL
)
SELECT t.customerID, t.productID, CAST(t.units AS BIGINT) AS units FROM t
JOIN (SELECT customerID, MAX(units) AS best FROM t GROUP BY customerID) b
  ON b.customerID = t.customerID AND b.best = t.units
"""

ORDER_FEED_LOAD_SQL = f"""
WITH {_PARSE_CTE}
SELECT file_name, line_no, received_at, customerID, orderID, productID, numberOfProduct, orderDate, status
FROM p WHERE text <> '' AND NOT (wrong_count OR bad_value)
"""

FEED_PURCHASE_RECONCILIATION_SQL = f"""
WITH l AS ({ORDER_FEED_LOAD_SQL}), b AS (
  SELECT orderDate, numberOfProduct AS f, 0 AS p FROM l WHERE status = 'delivered'
  UNION ALL SELECT orderDate, 0, numberOfProduct FROM purchases WHERE status = 'delivered'
)
SELECT orderDate, CAST(COALESCE(SUM(f), 0) AS BIGINT) AS feed_units, CAST(COALESCE(SUM(p), 0) AS BIGINT) AS purchase_units,
       CAST(COALESCE(SUM(f), 0) - COALESCE(SUM(p), 0) AS BIGINT) AS difference
FROM b GROUP BY orderDate
"""
