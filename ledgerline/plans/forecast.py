"""Monthly demand per product, forecast by a weighted mean of earlier months.

Each candidate ``fading`` makes months count less the older they are; 0 is the
plain mean.  The candidate with the smallest squared error over all products
in the newest known months wins.  To test the method on the last month, it is
chosen from the months before that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans import retail

FADING = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4)
#: Newest known months in which the candidates are compared.
TRIAL_MONTHS = 12


def _total_weight(months: int, fading: float) -> float:
    return sum((1 - fading) ** age for age in range(months))


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def demand_forecast(purchases: DataFrame, fading: tuple[float, ...] = FADING, trials: int = TRIAL_MONTHS) -> DataFrame:
    """productID, last_units, mean_units, last_forecast and next_forecast for every product with delivered lines.

    The last month is the newest with a delivered line.  ``mean_units`` is the
    mean of all months before it, ``last_forecast`` what those months foretell
    of it, and ``next_forecast`` what all months foretell of the month to come.
    Forecasts are never negative.  Two small results go to the driver: the
    first and last month, and each candidate's error.
    """
    lines = retail.delivered(purchases).where("productID is not null and orderDate is not null")
    monthly = (lines.groupBy("productID", _month(F.col("orderDate")).alias("month"))
               .agg(F.coalesce(F.sum("numberOfProduct"), F.lit(0)).alias("units")).checkpoint(eager=True))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return monthly.selectExpr("productID", "units as last_units", *[f"0D as {name}" for name in ("mean_units", "last_forecast", "next_forecast")])

    # A month adds to the forecasts of all later target months, and is itself the truth of its own.
    targets = range(max(first + 1, last - trials), last + 2)
    spread = monthly.withColumn("target", F.explode(F.array(*map(F.lit, targets)))).where("month <= target")
    age, earlier = F.col("target") - F.col("month") - 1, F.col("month") < F.col("target")
    weight = lambda fade: F.element_at(F.create_map(*[F.lit(x) for t in targets for x in (t, _total_weight(t - first, fade))]), F.col("target"))
    foretold = spread.groupBy("productID", "target").agg(
        F.sum(F.when(~earlier, F.col("units")).otherwise(0)).alias("truth"),
        *[F.sum(F.when(earlier, F.col("units") * F.pow(F.lit(1 - fade), age)).otherwise(0.0)).alias(f"_{k}") for k, fade in enumerate(fading)])
    forecasts = [F.greatest(F.col(f"_{k}") / weight(fade), F.lit(0.0)).alias(f"_{k}") for k, fade in enumerate(fading)]
    foretold = foretold.select("productID", "target", "truth", *forecasts).checkpoint(eager=True)

    def best(before: int) -> Column:
        """Forecasts of the candidate with the smallest error in the known months before ``before``."""
        known = foretold.where(F.col("target") < before)
        errors = known.agg(*[F.sum((F.col(f"_{k}") - F.col("truth")) ** 2) for k in range(len(fading))]).first()
        return F.col(f"_{min(range(len(fading)), key=lambda k: errors[k] or 0.0)}")

    at = lambda month, value: F.coalesce(F.max(F.when(F.col("target") == month, value)), F.lit(0.0))
    forecast = foretold.groupBy("productID").agg(at(last, best(last)).alias("last_forecast"), at(last + 1, best(last + 1)).alias("next_forecast"))
    units = lambda here: F.coalesce(F.sum(F.when(here, F.col("units"))), F.lit(0))
    known = monthly.groupBy("productID").agg(units(F.col("month") == last).alias("last_units"),
                                             (units(F.col("month") < last) / F.lit(float(max(last - first, 1)))).alias("mean_units"))
    return known.join(forecast, "productID")
