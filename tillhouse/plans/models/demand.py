"""Demand forecasts and discount response per product category."""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.times import day_of
from tillhouse.operators.joins import lookup
from tillhouse.plans.sales import facts
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop

HALF_LIFE_DAYS = 120
# Weight, in days, of the prior that shrinks each seasonal factor toward 1.
PRIOR_DAYS = 2
# Ridge penalty on the slope, equivalent to four weeks of flat demand (the sum of 28 squared, centred day offsets).
TREND_PRIOR_STRENGTH = 1827
# Residuals above this multiple of the weighted mean absolute residual are downweighted proportionally.
OUTLIER_THRESHOLD = 2.0
FIT_ITERATIONS = 30


def _categorised_lines(shop: Shop) -> DataFrame:
    products = facts.products(shop).where(col("category_id").isNotNull())
    return lookup(
        shop["order_items"].where(col("amount") > 0),
        products,
        "product_id",
        how="inner",
    )


def daily_demand(shop: Shop) -> DataFrame:
    """Return total ``units`` per ``category_id`` and ``day``, omitting days without sales."""
    return (
        lookup(
            _categorised_lines(shop), facts.dated_orders(shop), "order_id", how="inner"
        )
        .groupBy("category_id", day_of("created_at").alias("day"))
        .agg(F.sum("amount").alias("units"))
    )


def _to_daily_series(units_by_day: Mapping[date, int], start: date) -> pd.Series:
    """Return a zero-filled series of daily units from the earliest date up to, but excluding, ``start``."""
    calendar = np.arange(min(units_by_day), start, dtype="datetime64[D]")
    return pd.Series(
        [units_by_day.get(day, 0) for day in calendar.tolist()],
        pd.DatetimeIndex(calendar),
        float,
    )


def estimate_seasonality(
    units_by_day: Mapping[date, int], start: date
) -> dict[str, np.ndarray]:
    """Estimate multiplicative factors per ``weekday`` and ``day`` of the month, relative to a rolling median."""
    log_units = np.log1p(_to_daily_series(units_by_day or {start: 0}, start))
    residuals = log_units - log_units.rolling(29, center=True, min_periods=1).median()
    seasonality = {}
    for component in ("weekday", "day"):
        indices = getattr(log_units.index, component)
        medians = residuals.groupby(indices).median()
        counts = residuals.groupby(indices).size()
        effects = (
            (medians * counts / (counts + PRIOR_DAYS))
            .reindex(range(32), fill_value=0)
            .to_numpy()
        )
        seasonality[component], residuals = (
            np.exp(effects),
            residuals - effects[indices],
        )
    return seasonality


def forecast_series(
    units_by_day: Mapping[date, int],
    seasonality: Mapping[str, np.ndarray],
    start: date,
    days: int,
    half_life_days: float = HALF_LIFE_DAYS,
) -> list[float]:
    """Forecast daily units from ``start`` as seasonal factors times a linear trend fitted to the full history.

    Observation weights halve every ``half_life_days``. Outliers are also downweighted (Huber regression), since
    bulk orders are not representative of other days.
    """
    actual = _to_daily_series(units_by_day, start + timedelta(days))
    factors = np.prod(
        [
            factor[getattr(actual.index, component)]
            for component, factor in seasonality.items()
        ],
        axis=0,
    )
    design = np.column_stack(
        [np.ones(len(actual)), np.arange(len(actual)) - (len(actual) - days)]
    )
    x = design[:-days]
    y = (actual.to_numpy() / factors)[:-days]
    weights = recency_weights = 2 ** (x[:, 1] / half_life_days)
    for _ in range(FIT_ITERATIONS):
        coefficients = np.linalg.solve(
            x.T * weights @ x + np.diag([0, TREND_PRIOR_STRENGTH]), x.T * weights @ y
        )
        errors = np.abs(y - x @ coefficients) + 1e-9
        weights = recency_weights * np.minimum(
            OUTLIER_THRESHOLD * np.average(errors, weights=weights) / errors, 1
        )
    return (design @ coefficients * factors)[-days:].clip(min=0).tolist()


def forecast_demand(
    history: DataFrame, start: date, days: int, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return ``forecast_units`` per category and day, fitting a separate level and trend for each category.

    Seasonality is estimated shop-wide because individual categories are too noisy. A category has at most one
    row per day, so its history always fits in a single task.
    """
    seasonality = estimate_seasonality(
        dict(history.groupBy("day").agg(F.sum("units")).collect()), start
    )

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        units = forecast_series(
            dict(zip(pdf["day"], pdf["units"])),
            seasonality,
            start,
            days,
            half_life_days,
        )
        forecast_dates = [start + timedelta(offset) for offset in range(days)]
        return pd.DataFrame(
            {
                "category_id": pdf["category_id"].iloc[0],
                "day": forecast_dates,
                "forecast_units": units,
            }
        )

    return history.groupBy("category_id").applyInPandas(
        forecast, "category_id bigint, day date, forecast_units double"
    )


def category_demand_forecast(
    spark: SparkSession,
    source: str,
    start: str = "2024-06-03",
    days: int = 28,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast and actual daily units per category from ``start``, training on all earlier days."""
    demand = materialize(daily_demand(Shop.at(spark, source)))
    start_date = date.fromisoformat(start)
    return (
        forecast_demand(
            demand.where(col("day") < start_date), start_date, days, half_life_days
        )
        .join(demand, ["category_id", "day"], "left")
        .select(
            "category_id",
            "day",
            coalesce_zero("units").alias("actual_units"),
            "forecast_units",
        )
    )


def discount_response(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least squares regression of order line units on discount percentage (0 without a coupon) per category."""
    shop = Shop.at(spark, source)
    percent = when(col("coupon_id").isNull(), 0).otherwise(col("discount_percent"))
    percent_varies, amount_varies = (
        F.min(name) < F.max(name) for name in ("percent", "amount")
    )
    covariance = covar_pop("amount", "percent")
    slope = when(percent_varies, try_divide(covariance, var_pop("percent")))
    return (
        lookup(_categorised_lines(shop), facts.coupons(shop), "coupon_id")
        .withColumn("percent", percent)
        .where(col("percent").isNotNull())
        .groupBy("category_id")
        .agg(
            count("*").alias("lines"),
            (avg("amount") - slope * avg("percent")).alias("intercept"),
            slope.alias("slope"),
            when(
                amount_varies, try_divide(slope * covariance, var_pop("amount"))
            ).alias("r_squared"),
        )
    )
