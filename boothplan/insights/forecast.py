"""Forecast daily results with a multiplicative model: a date flag level times a facility factor.

In log space the model is a sum of three effects: the date flag, the facility's peer group (same grade, similar
traffic) and the facility itself. The last two are shrunk toward zero, so a facility with little history is
predicted like its peers. The log transform also makes the forecast target the median, which is robust to
outliers. Log values are summed as fixed-point integers to keep the forecast deterministic.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    rint,
    zeroifnull,
)

from boothplan.operators.joins import join_group_aggregates
from boothplan.operators.small import broadcast_if_small
from boothplan.scratch import materialize

FIRST_TEST_DAY = date(2026, 1, 1)
# Shrinkage priors: with this many days of history, an observed effect gets a weight of 0.5.
PEER_PRIOR_DAYS = 30
FACILITY_PRIOR_DAYS = 3
TRAFFIC_BANDS_PER_DOUBLING = 2
_LOG_SCALE = 10_000

_PEER_KEYS = ("po_level", "traffic_band")


def assign_peer_groups(facilities: DataFrame, traffic_totals: DataFrame) -> DataFrame:
    """Return each facility's grade and annual traffic band. Either may be null."""
    band = floor(log2(avg("foot_traffic_total")) * TRAFFIC_BANDS_PER_DOUBLING)
    bands = traffic_totals.groupBy("facility_code").agg(band.alias("traffic_band"))
    return facilities.join(bands, "facility_code", "left").select(
        "facility_code", *_PEER_KEYS
    )


def _aggregate_history(train_df: DataFrame) -> DataFrame:
    log_actual = rint(log1p(greatest("actual", lit(0))) * _LOG_SCALE).cast("bigint")
    return train_df.groupBy("facility_code", "date_flag").agg(
        count("*").alias("days"),
        F.sum("actual").alias("contracts"),
        F.sum(log_actual).alias("logs"),
    )


def _estimate_facility_effects(
    history: DataFrame, flag_levels: DataFrame, peers: DataFrame
) -> DataFrame:
    residuals = (
        history.join(flag_levels, "date_flag")
        .groupBy("facility_code")
        .agg(F.sum("days").alias("days"), expr("sum(logs - days * level) AS residual"))
    )
    facility_stats = peers.join(residuals, "facility_code", "left").fillna(
        0, ["days", "residual"]
    )
    peer_effects = facility_stats.groupBy(*_PEER_KEYS).agg(
        (F.sum("residual") / (F.sum("days") + PEER_PRIOR_DAYS)).alias("peer_effect")
    )
    return join_group_aggregates(
        facility_stats, broadcast_if_small(peer_effects), _PEER_KEYS
    ).selectExpr(
        "facility_code",
        f"peer_effect + (residual - days * peer_effect) / (days + {FACILITY_PRIOR_DAYS}) AS effect",
    )


def forecast(
    daily_results: DataFrame, peers: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on the results before ``first_test_day`` and predict those on or after it.

    ``baseline`` is a naive forecast for comparison: the mean training result for the row's date flag.
    """
    results = materialize(
        daily_results.filter("calendar_date IS NOT NULL AND actual IS NOT NULL"),
        "results",
    )
    is_training = col("calendar_date") < first_test_day
    history = materialize(_aggregate_history(results.filter(is_training)), "history")
    mean_exprs = (
        expr("sum(contracts) / sum(days) AS baseline"),
        expr("sum(logs) div sum(days) AS level"),
    )
    flag_levels = broadcast_if_small(history.groupBy("date_flag").agg(*mean_exprs))
    global_means = history.agg(*mean_exprs).fillna(0).first()
    log_prediction = (col("level") + zeroifnull("effect")) / _LOG_SCALE
    return (
        results.filter(~is_training)
        .join(
            _estimate_facility_effects(history, flag_levels, peers),
            "facility_code",
            "left",
        )
        .join(flag_levels, "date_flag", "left")
        .fillna(global_means.asDict())
        .select(
            "facility_code",
            "calendar_date",
            "actual",
            "date_flag",
            "baseline",
            greatest(expm1(log_prediction), lit(0.0)).alias("predicted"),
        )
    )
