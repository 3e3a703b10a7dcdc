"""One entry point per query: ``name(spark, folder) -> DataFrame``.

``folder`` holds the tables as ``<name>.parquet`` (see
:mod:`ledgerline.sources.tables`).  Each function reads the tables it needs
with their declared schemas and returns the lazy result of the matching
query in :mod:`ledgerline.plans`; jobs that write tables or files put them
under the session's shared checkpoint directory (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs import favorites, feed_load, line_history, order_repair, report, sales, stock, workforce_load
from ledgerline.plans import feed, forecast, learned, retail, roster, workforce
from ledgerline.session import input_tag, work_folder
from ledgerline.sources.published import PublishedTable
from ledgerline.sources.tables import read_table, table_path
from ledgerline.streaming import feed_stream


# Fixed reporting date for the tenure reports, so a rerun gives the same
# ranks; the plan functions themselves default to today.
REPORT_DATE = _dt.date(2022, 4, 1)


def _t(spark: SparkSession, folder: str, *names: str):
    return [read_table(spark, folder, n) for n in names]


# Retail ---------------------------------------------------------------------

def customer_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered units per (customerID, productID); NULL keys form their own groups."""
    return retail.customer_product_totals(*_t(spark, folder, "purchases"))


def favorite_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's most-ordered products by delivered units, ties kept."""
    return retail.favorite_by_quantity(*_t(spark, folder, "shoppers", "catalog", "purchases"))


def favorite_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's products with the highest delivered spend at catalog price."""
    return retail.favorite_by_spend(*_t(spark, folder, "shoppers", "catalog", "purchases"))


def favorite_names(spark: SparkSession, folder: str) -> DataFrame:
    """The two-column report: shopper name and favourite product name."""
    return retail.favorite_names(favorite_by_quantity(spark, folder))


def product_units_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered units, lines and distinct buyers per product id (NULL id its own group)."""
    return retail.product_units_delivered(*_t(spark, folder, "purchases"))


def customer_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered units, distinct orders and spend at catalog price per customer."""
    return retail.customer_spend_totals(*_t(spark, folder, "purchases", "catalog"))


def spend_rank_global(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every customer with spend, highest first, ties sharing a rank."""
    return retail.spend_rank_global(*_t(spark, folder, "purchases", "catalog"))


def top_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the customers with the most delivered units of it, ties kept."""
    return retail.top_buyers_per_product(*_t(spark, folder, "purchases"))


def favorite_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers have each product among their favourites by units."""
    return retail.favorite_product_popularity(*_t(spark, folder, "purchases"))


def favorite_quantity_vs_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose favourite products by units differ from those by spend."""
    return retail.favorite_quantity_vs_spend(*_t(spark, folder, "purchases", "catalog"))


def shoppers_without_favorite(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper rows that get only the NULL-product row in the favourites report, and why."""
    return retail.shoppers_without_favorite(*_t(spark, folder, "shoppers", "catalog", "purchases"))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and units per customer and raw, un-normalised status value."""
    return retail.order_status_counts(*_t(spark, folder, "purchases"))


def catalog_never_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose id (or NULL id) never appears on a delivered line."""
    return retail.catalog_never_delivered(*_t(spark, folder, "catalog", "purchases"))


def oversold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose delivered units exceed the stock the catalog lists."""
    return retail.oversold_products(*_t(spark, folder, "catalog", "purchases"))


def monthly_favorite_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most-ordered products in each calendar month, ties kept."""
    return retail.monthly_favorite_by_quantity(*_t(spark, folder, "purchases"))


def inactive_shopper_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines and units still going to shopper ids marked banned or canceled."""
    return retail.inactive_shopper_demand(*_t(spark, folder, "shoppers", "purchases"))


def orders_before_join(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines dated before the ordering shopper's join date."""
    return retail.orders_before_join(*_t(spark, folder, "shoppers", "purchases"))


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines stored two or more times as exact copies, with the copy count."""
    return retail.duplicate_order_lines(*_t(spark, folder, "purchases"))


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last delivered order date and distinct delivered orders per customer."""
    return retail.customer_order_span(*_t(spark, folder, "purchases"))


def repeat_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """(customer, product) pairs delivered in two or more distinct orders."""
    return retail.repeat_product_buyers(*_t(spark, folder, "purchases"))


def top_products_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's top-k products by delivered units; ties at the cut are kept."""
    return retail.top_products_per_customer(*_t(spark, folder, "purchases"), k=3)


def shopper_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper ids that are NULL or repeated, with row and distinct-row counts."""
    return retail.shopper_key_violations(*_t(spark, folder, "shoppers"))


def catalog_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids that are NULL or repeated, and how many distinct prices the copies carry."""
    return retail.catalog_key_violations(*_t(spark, folder, "catalog"))


def order_line_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """(orderID, productID) keys that repeat or contain NULL, with row counts."""
    return retail.order_line_key_violations(*_t(spark, folder, "purchases"))


def order_reference_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line and failing reference ('customer' or 'product')."""
    return retail.order_reference_orphans(*_t(spark, folder, "purchases", "shoppers", "catalog"))


def frequent_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products delivered together in at least ``min_orders`` distinct orders."""
    return retail.frequent_product_pairs(*_t(spark, folder, "purchases"), min_orders=2)


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per product over delivered lines (HyperLogLog)."""
    return retail.approx_distinct_buyers_per_product(*_t(spark, folder, "purchases"))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products taking at least ``min_share`` of all delivered units."""
    return retail.approx_heavy_hitter_products(*_t(spark, folder, "purchases"))


def sample_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """A random sample keeping each order line with probability ``fraction``."""
    return retail.sample_orders_by_status(*_t(spark, folder, "purchases"), fraction=0.01, seed=7)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Top-``k`` catalog products per customer that the customer has not had delivered."""
    return learned.product_recommendations(*_t(spark, folder, "purchases", "catalog"), k=10)


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the learned recommendations and of a popularity list on each customer's last order day."""
    return learned.recommendation_backtest(*_t(spark, folder, "purchases"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month come back in later months."""
    return retail.customer_retention(*_t(spark, folder, "purchases"))


def feed_purchase_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered units per order day in the loaded feed against those in purchases."""
    return feed.reconcile_units(order_feed_load(spark, folder), *_t(spark, folder, "purchases"))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's delivered units in the last month, and forecasts of that month and the next."""
    return forecast.demand_forecast(*_t(spark, folder, "purchases"))


def shopper_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer with delivered lines, its segment and the features that placed it there."""
    return learned.shopper_segments(*_t(spark, folder, "purchases", "catalog"), k=4)


def delivered_status_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left out of every delivered total because their status only looks delivered."""
    return retail.delivered_status_variants(*_t(spark, folder, "purchases"))


def shopper_status_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper rows per status after trimming and lower-casing, with the raw spellings seen."""
    return retail.shopper_status_normalised(*_t(spark, folder, "shoppers"))


# Workforce ------------------------------------------------------------------

def paid_above_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Staff paid strictly more than their direct manager (salary only)."""
    return workforce.paid_above_manager(*_t(spark, folder, "staff"))


def lowest_paid_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """Staff on their department's lowest salary, ties kept; NULL department or pay excluded."""
    return workforce.lowest_paid_in_department(*_t(spark, folder, "staff"))


def highest_paid_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """Staff on their department's highest salary, ties kept."""
    return workforce.highest_paid_in_department(*_t(spark, folder, "staff"))


def large_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Departments (NULL as one) with strictly more than ``more_than`` staff."""
    return workforce.large_departments(*_t(spark, folder, "staff"))


def no_manager_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """Staff with no manager working in their own department."""
    return workforce.no_manager_in_department(*_t(spark, folder, "staff"))


def salary_rank_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each salary within its department, highest first, NULL pay last."""
    return workforce.salary_rank_in_department(*_t(spark, folder, "staff"))


def direct_report_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Direct reports per manager id, whether the manager is known, and same-department reports."""
    return workforce.direct_report_counts(*_t(spark, folder, "staff"))


def manager_in_other_department(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose known manager (not themself) works in a different department."""
    return workforce.manager_in_other_department(*_t(spark, folder, "staff"))


def hires_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Hires per department and calendar year."""
    return workforce.hires_per_year(*_t(spark, folder, "staff"))


def unknown_manager_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose non-NULL manager id is not an employee."""
    return workforce.unknown_manager_refs(*_t(spark, folder, "staff"))


def commission_share_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Commission earners per department and commission's share of pay plus commission."""
    return workforce.commission_share_by_department(*_t(spark, folder, "staff"))


def no_manager_with_department_name(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`no_manager_in_department` with the department's name (NULL kept)."""
    return workforce.no_manager_with_department_name(*_t(spark, folder, "staff", "departments"))


def department_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and pay totals for every department, plus the NULL-department group."""
    return workforce.department_payroll(*_t(spark, folder, "staff", "departments"))


def tenure_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Company-wide rank by days employed, longest first, unknown hire dates first."""
    return workforce.tenure_rank(*_t(spark, folder, "staff"), as_of=REPORT_DATE)


def tenure_rank_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by days employed within each department (NULL department ranked among itself)."""
    return workforce.tenure_rank_by_department(*_t(spark, folder, "staff"), as_of=REPORT_DATE)


def tenure_rank_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by days employed within each exact job title."""
    return workforce.tenure_rank_by_job(*_t(spark, folder, "staff"), as_of=REPORT_DATE)


def longest_serving_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` longest-serving staff of each department, ties at the cut kept."""
    return workforce.longest_serving_per_department(*_t(spark, folder, "staff"), k=3, as_of=REPORT_DATE)


def headcount_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Staff per pay band, largest count first; a salary in overlapping bands counts in each."""
    return workforce.headcount_by_grade(*_t(spark, folder, "staff", "pay_bands"))


def headcount_by_department_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Staff per (department, pay band)."""
    return workforce.headcount_by_department_grade(*_t(spark, folder, "staff", "pay_bands"))


def staff_outside_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose (non-NULL) salary falls in no pay band."""
    return workforce.staff_outside_bands(*_t(spark, folder, "staff", "pay_bands"))


def overlapping_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of grades whose salary ranges overlap, with the shared range."""
    return workforce.overlapping_bands(*_t(spark, folder, "pay_bands"))


def management_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Every (employee, manager above them, levels up) pair, following manager ids to the top."""
    return workforce.management_chain(*_t(spark, folder, "staff"))


def management_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee: managers above them, the last one reached, and why the chain ends."""
    return workforce.management_depth(*_t(spark, folder, "staff"))


def management_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Employees on a management loop, with the loop's size and smallest id."""
    return workforce.management_cycles(*_t(spark, folder, "staff"))


def org_subtree_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee: direct reports and everyone below them."""
    return workforce.org_subtree_size(*_t(spark, folder, "staff"))


def approx_salary_quantiles_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Exact headcount with pay and approximate median and 90th percentile salary per department."""
    return workforce.approx_salary_quantiles_by_department(*_t(spark, folder, "staff"))


# Order feed -----------------------------------------------------------------

def order_feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines, one per non-empty feed line, with ``malformed``."""
    return feed.parse_feed(*_t(spark, folder, "order_feed"))


def order_feed_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: lines that cannot be loaded as typed order lines, with the reason."""
    return feed.bad_lines(*_t(spark, folder, "order_feed"))


def order_feed_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed order lines, with first arrival and number of copies."""
    return feed.dedupe_lines(*_t(spark, folder, "order_feed"))


def order_feed_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that landed more than ``lateness_days`` after their order date, or before it."""
    return feed.late_lines(*_t(spark, folder, "order_feed"), lateness_days=7)


def order_feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: line counts by outcome and the order-date range of good lines."""
    return feed.file_summary(*_t(spark, folder, "order_feed"))


def order_feed_daily_units_by_arrival_day(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered units and lines per day of arrival, on time and late."""
    return feed.units_by_arrival_day(order_feed_dedupe(spark, folder))


# Roster printouts -----------------------------------------------------------

def roster_staff_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Employee printouts as typed rows."""
    return roster.parse_staff(*_t(spark, folder, "roster_sheets"))


def roster_department_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Department printouts as typed rows."""
    return roster.parse_departments(*_t(spark, folder, "roster_sheets"))


def roster_grade_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Salary-grade printouts as typed rows."""
    return roster.parse_grades(*_t(spark, folder, "roster_sheets"))


def roster_cell_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of every data line: position, header name, trimmed value and kind."""
    return roster.cell_kinds(*_t(spark, folder, "roster_sheets"))


def roster_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed printout rows whose key is missing or invalid."""
    return roster.required_values(*_t(spark, folder, "roster_sheets"))


def roster_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Employee ids printed on more than one line of the same sheet."""
    return roster.key_violations(*_t(spark, folder, "roster_sheets"))


def roster_department_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Printed employees whose non-NULL department id is not in the department table."""
    return roster.department_orphans(*_t(spark, folder, "roster_sheets", "departments"))


def roster_type_bound_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Printed cells too long for their VARCHAR or too large for their DECIMAL column."""
    return roster.type_bound_violations(*_t(spark, folder, "roster_sheets"))


# Whole jobs -----------------------------------------------------------------

def _job_folder(spark: SparkSession, job: str, folder: str) -> str:
    return work_folder(spark, f"{job}/{input_tag(folder)}")


def favorite_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report and return the path of the written file."""
    out = _job_folder(spark, "favorite_product_report", folder)
    path = report.favorite_report_job(spark, table_path(folder, "shoppers"), table_path(folder, "catalog"),
                                      table_path(folder, "purchases"), out, by="quantity")
    return report.read_report(spark, path)


def favorite_product_report_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report and return the path of the written file."""
    out = _job_folder(spark, "favorite_product_report_by_spend", folder)
    path = report.favorite_report_job(spark, table_path(folder, "shoppers"), table_path(folder, "catalog"),
                                      table_path(folder, "purchases"), out, by="spend")
    return report.read_report(spark, path)


def order_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every not-yet-committed file of ``feed``; returns the number of files committed."""
    base = f"{_job_folder(spark, 'order_feed_load', folder)}/{_feed_version(spark, folder)}"
    table, quarantine, ledger = f"{base}/order_lines", f"{base}/quarantine", f"{base}/ledger"
    feed_load.load_feed(spark, read_table(spark, folder, "order_feed"), table, quarantine, ledger)
    return feed_load.read_loaded(spark, table, ledger)


def order_feed_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's good lines into the order-line state table at ``table``."""
    table = f"{_job_folder(spark, 'order_feed_merge', folder)}/{_feed_version(spark, folder)}/order_lines_by_range"
    return feed_load.upsert_order_lines(spark, read_table(spark, folder, "order_feed"), table)


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each order line in the feed, with the period in which it was valid."""
    table = PublishedTable(spark, f"{_job_folder(spark, 'order_line_history', folder)}/{_feed_version(spark, folder)}")
    line_history.load(read_table(spark, folder, "order_feed"), table)
    return line_history.read_history(table)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often order lines move from one status to another, and the median hours it takes."""
    return line_history.status_transitions(order_line_history(spark, folder))


def order_lines_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with one spelling per status, gaps filled from the same order and copies folded."""
    table = PublishedTable(spark, _job_folder(spark, "order_lines_repair", folder))
    return order_repair.repair_job(*_t(spark, folder, "purchases"), table)


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered units, buyers and spend per month and product, with subtotals."""
    table = PublishedTable(spark, _job_folder(spark, "sales_report", folder))
    return sales.sales_job(*_t(spark, folder, "purchases", "catalog"), table)


def stock_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Pending order lines with the units that the stock in the catalog covers, oldest lines first."""
    table = PublishedTable(spark, _job_folder(spark, "stock_allocation", folder))
    return stock.allocation_job(*_t(spark, folder, "purchases", "catalog"), table)


def workforce_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Drop, create and load department, employees and salary_grade; return the counts."""
    base = _job_folder(spark, "workforce_reload", folder)
    database = f"workforce_{input_tag(folder)}"
    return workforce_load.reload_workforce(spark, read_table(spark, folder, "roster_sheets"), database, base)


def staff_merge_from_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The stored employee table after merging the newer printouts."""
    version = _version(spark, folder, "staff", "roster_sheets", "departments")
    table = PublishedTable(spark, f"{_job_folder(spark, 'staff_merge_from_roster', folder)}/{version}")
    workforce_load.store_staff(read_table(spark, folder, "staff"), table)
    return workforce_load.merge_staff_table(table, *_t(spark, folder, "roster_sheets", "departments"))


def staff_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that merging the newer printouts changes in the employee table, old against new."""
    staff, sheets, departments = _t(spark, folder, "staff", "roster_sheets", "departments")
    return workforce_load.change_log(staff, workforce_load.merge_candidates(sheets, departments))


def favorite_changes_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose favourite products change when the merged feed is added to the purchases."""
    purchases, lines = _t(spark, folder, "purchases", "order_feed")
    version = _version(spark, folder, "purchases", "order_feed")
    table = PublishedTable(spark, f"{_job_folder(spark, 'favorite_changes_from_feed', folder)}/{version}")
    favorites.store(purchases, table)
    return favorites.refresh(purchases, feed.merge_feed(lines), "feed", table)


# Streaming ------------------------------------------------------------------

def _feed_source(folder: str) -> str:
    # The feed table is one file; a one-file glob lets the file stream source watch it.
    return f"{folder.rstrip('/')}/order_feed{{.parquet}}"


def _version(spark: SparkSession, folder: str, *names: str) -> str:
    """Changes when the tables' files do, so that rewritten tables start with results of their own."""
    total = 0
    for name in names:
        files = spark.read.parquet(table_path(folder, name)).select(
            "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        total = 31 * total + int(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0] or 0)
    return f"{total % 2**64:016x}"


def _feed_version(spark: SparkSession, folder: str) -> str:
    return _version(spark, folder, "order_feed")


def _stream_latest_lines(spark: SparkSession, folder: str) -> DataFrame:
    base = _job_folder(spark, "order_feed_stream_lines", folder) + "/" + _feed_version(spark, folder)
    query = feed_stream.start_latest_lines(feed_stream.read_feed_stream(spark, _feed_source(folder)),
                                           f"{base}/state_log", f"{base}/checkpoint")
    query.awaitTermination()
    return feed_stream.current_lines(spark, f"{base}/state_log")


def order_feed_stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered units per (customerID, productID) over the current lines."""
    return feed_stream.running_totals(_stream_latest_lines(spark, folder))


def order_feed_stream_favorites(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's products at their maximum current delivered total, ties kept."""
    return feed_stream.current_favorites(_stream_latest_lines(spark, folder))


def order_feed_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first arrival of every distinct typed line and emit changes to ``state_log``."""
    base = _job_folder(spark, "order_feed_stream_arrivals", folder) + "/" + _feed_version(spark, folder)
    query = feed_stream.start_first_arrivals(feed_stream.read_feed_stream(spark, _feed_source(folder)),
                                             f"{base}/state_log", f"{base}/checkpoint")
    query.awaitTermination()
    return feed_stream.on_time_daily_units(feed_stream.current_first_arrivals(spark, f"{base}/state_log"), 7)
