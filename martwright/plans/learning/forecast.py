"""Daily demand forecasting."""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import day_of
from martwright.operators.grouping import summarize, summarize_non_null_keys
from martwright.plans import entities
from martwright.sources.raw_tables import RawTables
from martwright.sources.schemas import PURCHASED_AT
from martwright.workspace import checkpointed

FORECAST_START_DATE = date(2018, 8, 4)
HORIZON_DAYS = 28

# Half-life of the exponential decay weights used to fit the trend and weekly seasonality.
TREND_HALF_LIFE_DAYS = 56
# Half-life of the exponential decay weights used to compute each state's share of orders.
HALF_LIFE_DAYS = 365


def forecast_daily_orders(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START_DATE,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily orders per customer state for ``days`` days beginning at ``start``.

    State-level daily counts are too noisy to extrapolate, so a marketplace-wide linear trend with
    multiplicative weekly seasonality is allocated to states by their share of orders. The fit uses
    all history before ``start``, with recent days weighted more heavily.
    """
    orders = entities.orders_with_customer(RawTables.at(spark, data_dir))
    orders = orders.withColumn("purchase_date", day_of(PURCHASED_AT))
    grid_keys = ["customer_state", "purchase_date"]
    daily_orders = checkpointed(
        summarize_non_null_keys(orders, grid_keys, n_orders=F.count("*"))
    )

    offset = F.datediff("purchase_date", F.lit(start))
    history = daily_orders.where(offset < 0)
    weighted_orders = F.sum(
        F.col("n_orders") * F.pow(F.lit(2.0), offset / HALF_LIFE_DAYS)
    )
    share = F.try_divide(weighted_orders, history.agg(weighted_orders).scalar())
    state_shares = summarize(history, ["customer_state"], state_share=share)
    # Safe to collect to the driver: there is at most one row per calendar day.
    daily_totals = dict(
        summarize(history, [offset.alias("offset")], n=F.sum("n_orders")).collect()
    )

    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))
    forecast = F.lit(_forecast_total_orders(daily_totals, days))[offset] * F.col(
        "state_share"
    )
    return (
        state_shares.withColumn("purchase_date", F.explode(horizon))
        .join(daily_orders, grid_keys, "left")
        .select(
            *grid_keys,
            F.zeroifnull("n_orders").alias("actual_orders"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_orders"),
        )
    )


def _forecast_total_orders(daily_totals: Mapping[int, int], days: int) -> np.ndarray:
    """Forecast total orders at day offsets 0, 1, ... from ``daily_totals`` at offsets -1, -2, ...

    Uses weighted least squares, treating missing days as zero orders. Falls back to the weighted
    mean with less than two weeks of history, which is too short to separate trend from seasonality.
    """
    past = np.arange(min(daily_totals, default=-1), 0)
    orders = np.array([daily_totals.get(day, 0) for day in past.tolist()], float)
    weights = 2.0 ** (past / TREND_HALF_LIFE_DAYS)
    future = np.arange(days)
    if len(past) < 14 or not weights @ orders:
        return np.full(days, np.average(orders, weights=weights))

    def predict_trend(seasonality: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        design = (
            np.column_stack([np.ones(len(past)), past]) * seasonality[past % 7, None]
        )
        sqrt_w = np.sqrt(weights)
        level, slope = np.linalg.lstsq(
            design * sqrt_w[:, None], orders * sqrt_w, rcond=None
        )[0]
        return np.maximum(level + slope * offsets, 0)

    actual = np.bincount(past % 7, weights * orders)
    expected = np.bincount(past % 7, weights * predict_trend(np.ones(7), past))
    seasonality = np.divide(actual, expected, out=np.ones(7), where=expected > 0)
    return predict_trend(seasonality, future) * seasonality[future % 7]
