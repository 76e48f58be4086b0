"""Booking priority of each office's facilities, ranked by low cost and high target."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from boothplan.date_flags import get_flag_columns
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.ranking import with_rank
from boothplan.operators.reshape import pivot_labels, unpivot_labels
from boothplan.plans.inputs import MEAN_TARGET_COLUMNS, PROFILE_COLUMNS
from boothplan.scratch import materialize

_COST = "cost"
_FACILITY_KEYS = ("regional_office", "plan_month", "facility_code")
_RANKING_PARTITION_KEYS = ("regional_office", "plan_month", "measure")


def rank_facilities(profile: DataFrame) -> DataFrame:
    """Rank profile rows per office and month: by cost, by each flag's target, and by the sum of both ranks.

    The measures are unpivoted so that the nineteen rankings take two long-format passes. A facility is ranked only for
    the flags that occur in the month. Other profile columns are joined back afterwards, so ``profile`` is scanned
    three times.
    """
    is_cost = col("measure") == _COST
    measures = unpivot_labels(
        profile,
        _FACILITY_KEYS,
        {_COST: "cpa", **MEAN_TARGET_COLUMNS},
        "measure",
        "value",
    )
    ascending_measures = measures.withColumn(
        "value", when(is_cost, col("value")).otherwise(-col("value"))
    )
    cost_rank = F.max(when(is_cost, col("rank"))).over(
        Window.partitionBy(*_FACILITY_KEYS)
    )
    rank_sums = with_rank(
        ascending_measures, _RANKING_PARTITION_KEYS, ["value"], "rank"
    ).withColumn("rank_sum", when(~is_cost, col("rank") + cost_rank))
    priorities = with_rank(
        materialize(rank_sums, "rank-sums"),
        _RANKING_PARTITION_KEYS,
        ["rank_sum"],
        "priority",
    )
    pivot_columns = {
        "rank": {_COST: "cpa_rank", **get_flag_columns("{}_rank")},
        "rank_sum": get_flag_columns("{}_rank_sum"),
        "priority": get_flag_columns("{}_priority"),
    }
    # A facility with conflicting limits has several profile rows. Each counts in the ranking, and all share the same ranks.
    ranks = pivot_labels(
        priorities.repartition(*_FACILITY_KEYS).distinct(),
        _FACILITY_KEYS,
        "measure",
        pivot_columns,
    )
    return profile.join(hint_shuffle_hash(ranks), list(_FACILITY_KEYS)).select(
        *PROFILE_COLUMNS, *ranks.columns[len(_FACILITY_KEYS) :]
    )
