"""Stock allocation, sales report, order-line repair, status transitions, arrival days and the demand forecast."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from ledgerline import runs
from ledgerline.jobs import order_repair
from ledgerline.operators.running import exact_median, total_before
from ledgerline.plans import forecast
from ledgerline.sources.tables import PURCHASES, read_table
from tests.oracle import assert_same


@pytest.fixture
def many_ranges(spark):
    """Keep small shuffle partitions apart, so that a group spans several ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_running_totals_and_medians_of_a_large_group(spark, many_ranges):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["b", None]), rng.choice([None, *range(300)]), rng.randrange(9), k) for k in range(3000)]
    df = spark.createDataFrame(rows, "g string, at int, n int, id int")
    got = total_before(df, ["g"], ["at", "id"], "n", "before").collect()
    sums, want = defaultdict(int), {}
    for g, at, n, k in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[3])):
        want[k], sums[g] = sums[g], sums[g] + n
    assert len(got) == len(rows) and {r["id"]: r["before"] for r in got} == want
    medians = {r["g"]: r["m"] for r in exact_median(df, ["g"], "at", "m").collect()}
    assert medians == {g: statistics.median(r[1] for r in rows if r[0] == g and r[1] is not None) for g in sums}
    assert exact_median(df.where("at is null"), ["g"], "at", "m").count() == 0


def test_repairing_twice_changes_nothing(spark, odd):
    purchases = read_table(spark, odd, "purchases")
    once = order_repair.repaired(purchases)
    again = order_repair.repaired(once.drop("copies"))
    assert once.select(order_repair.LINE).exceptAll(again.select(order_repair.LINE)).count() == 0
    assert again.where("copies <> 1").count() == 0
    assert once.agg({"copies": "sum"}).first()[0] == purchases.count()


def test_report_levels_add_up(spark, sf0001):
    rows = runs.sales_report(spark, sf0001).groupBy("level").agg({"units": "sum", "spend": "sum"}).collect()
    assert len(rows) == 4 and len({r["sum(units)"] for r in rows}) == 1
    assert max(r["sum(spend)"] for r in rows) == pytest.approx(min(r["sum(spend)"] for r in rows))


def _monthly(spark, units: dict[int, list[int]]):
    return spark.createDataFrame([(1, 1, product, n, dt.date(2020 + k // 12, k % 12 + 1, 3), "delivered")
                                  for product, months in units.items() for k, n in enumerate(months)], PURCHASES)


def test_forecast_follows_a_level_that_moved(spark):
    rows = {r["productID"]: r for r in forecast.demand_forecast(_monthly(spark, {1: [10] * 20 + [50] * 20, 2: [4] * 40, 3: [7]})).collect()}
    assert (rows[1]["last_units"], rows[1]["mean_units"]) == (50, pytest.approx((200 + 950) / 39))
    assert 45 < rows[1]["last_forecast"] <= 50 and 45 < rows[1]["next_forecast"] <= 50
    assert rows[2]["last_forecast"] == pytest.approx(4) and rows[2]["next_forecast"] == pytest.approx(4)
    assert rows[3]["last_units"] == 0 and 0 <= rows[3]["next_forecast"] < 0.1


def test_forecast_sees_nothing_of_the_month_it_is_tested_on(spark):
    months = [3, 9, 2, 8, 4, 7, 1, 9, 5, 6]
    forecasts = [forecast.demand_forecast(_monthly(spark, {1: [*months, last]})).first()["last_forecast"] for last in (0, 5000)]
    assert forecasts[0] == forecasts[1]


def test_forecast_of_little_or_nothing(spark, odd):
    one = forecast.demand_forecast(_monthly(spark, {1: [6], 2: [-2]})).orderBy("productID").collect()
    assert [tuple(r) for r in one] == [(1, 6, 0.0, 0.0, 6.0), (2, -2, 0.0, 0.0, 0.0)]
    assert forecast.demand_forecast(spark.createDataFrame([], PURCHASES)).columns == ["productID", "last_units", "mean_units", "last_forecast", "next_forecast"]
    rows = runs.demand_forecast(spark, odd)
    error = lambda name: rows.selectExpr(f"sum(pow({name} - last_units, 2))").first()[0]
    assert error("last_forecast") <= 1.1 * error("mean_units")
    assert rows.where("last_forecast < 0 or next_forecast < 0 or isnan(next_forecast) or last_forecast is null").count() == 0
