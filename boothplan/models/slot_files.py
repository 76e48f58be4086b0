"""Build the fact table's Parquet files column by column with Arrow.

Most slot columns depend only on period, facility and flag; the rest, except the date, also depend on the week.
Spark therefore joins and shuffles only the snapshot rows, each with its weekly seasonal indices. Each task expands
those rows to weeks and days one month at a time, and encodes the result as that month's part file.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    dense_rank,
    expr,
    flatten,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from boothplan.functions.dates import year_month
from boothplan.functions.text import concat_ws_strict
from boothplan.models import slots
from boothplan.models.seasonal import (
    index_candidates,
    index_fallback_chain,
    with_seasonal_indices,
)
from boothplan.operators.joins import cross_join_small
from boothplan.operators.small import broadcast_if_small, small_copy
from boothplan.session import add_package_to_worker_path, get_shuffle_partitions
from boothplan.sources.encoded import EncodedTable, get_arrow_codec, encode

_PERIOD, _MONTH = slots.PARTITION_COLUMNS
_WEEK_KEYS = ("month_no", "week_number_monthly")
_PART_FILE_SCHEMA = f"{_PERIOD} string, {_MONTH} string, content binary"


def _month_layouts(days: DataFrame) -> DataFrame:
    """Collect ``weeks`` per month and flag, each with its ``dates`` and offset (``place``) in the flag's weeks of a year."""
    week_offset = (
        dense_rank().over(Window.partitionBy("date_flag").orderBy(*_WEEK_KEYS)) - 1
    )
    return (
        days.groupBy(
            year_month("calendar_date").alias(_MONTH), "date_flag", *_WEEK_KEYS
        )
        .agg(sort_array(collect_list("calendar_date")).alias("dates"))
        .withColumns(
            {"place": week_offset, "label": concat_ws_strict("_", *_WEEK_KEYS)}
        )
        .groupBy(_MONTH, "date_flag")
        .agg(
            sort_array(
                collect_list(struct("place", *_WEEK_KEYS, "label", "dates"))
            ).alias("weeks")
        )
    )


def _indices_by_flag(index_maps: DataFrame, days: DataFrame) -> DataFrame:
    """Convert each ``index_book`` to a map from flag to its resolved weekly indices, ordered by ``place``."""
    week_numbers = sort_array(collect_set(struct("week_number_monthly")))[
        "week_number_monthly"
    ]
    months = days.groupBy("date_flag", "month_no").agg(week_numbers.alias("numbers"))
    resolved_indices = transform(
        "numbers",
        lambda week: coalesce(*index_fallback_chain("indices", week).values()),
    )
    return (
        cross_join_small(
            index_maps.repartition(
                get_shuffle_partitions(index_maps.sparkSession), "facility_code"
            ),
            months,
        )
        .withColumn("indices", index_candidates())
        .select(
            "facility_code",
            "date_flag",
            struct("month_no", resolved_indices.alias("found")).alias("month"),
        )
        .groupBy("facility_code", "date_flag")
        .agg(flatten(sort_array(collect_list("month"))["found"]).alias("z_scores"))
        .groupBy("facility_code")
        .agg(
            map_from_entries(collect_list(struct("date_flag", "z_scores"))).alias(
                "index_book"
            )
        )
    )


def _scale_by_index(values: pa.Array, z_scores: pa.Array) -> pa.Array:
    """Arrow version of :func:`boothplan.functions.numbers.scale_by_index`. Integer division also truncates to zero."""
    tenths = pc.round(pc.multiply(z_scores, 10)).cast(pa.int64())
    tens = pc.divide(values, 10)
    scaled_remainder = pc.multiply_checked(
        pc.subtract(values, pc.multiply(tens, 10)), tenths
    )
    rounded = pc.divide(
        pc.add_checked(scaled_remainder, pc.multiply(pc.sign(scaled_remainder), 5)), 10
    )
    return pc.add_checked(pc.multiply_checked(tens, tenths), rounded)


def _take_dictionary_encoded(values: pa.Array, positions: pa.Array) -> pa.Array:
    """Take the values at the given positions. Strings are dictionary-encoded, which Parquet writes without re-encoding."""
    is_string = values.type in (pa.string(), pa.large_string())
    return (values.dictionary_encode() if is_string else values).take(positions)


def _build_month_slots(
    flag_targets: pa.RecordBatch, layout: pa.RecordBatch, columns: Sequence[str]
) -> pa.Table:
    """Expand the target rows into daily slots for one month, preserving row order."""
    layout_positions = pc.index_in(flag_targets["date_flag"], layout["date_flag"])
    matched_rows = flag_targets.filter(layout_positions.is_valid())
    week_lists = layout["weeks"].take(layout_positions.drop_null())
    weeks = week_lists.flatten()
    week_to_row = week_lists.value_parent_indices()
    dates = weeks.field("dates").flatten()
    day_to_week = weeks.field("dates").value_parent_indices()
    day_to_row = week_to_row.take(day_to_week)

    z_score_lists = matched_rows["z_scores"]
    search_keys = matched_rows["special_period_search_key"].take(week_to_row)
    start_offsets = pc.if_else(
        z_score_lists.is_valid(), z_score_lists.offsets[:-1], None
    )
    z_scores = z_score_lists.values.take(
        pc.add(start_offsets.take(week_to_row), weeks.field("place"))
    )
    weekly_columns = {name: weeks.field(name) for name in _WEEK_KEYS} | {
        "z_score": z_scores,
        "normal_period_search_key": pc.binary_join_element_wise(
            search_keys, weeks.field("label"), pa.scalar("_", search_keys.type)
        ),
    }
    for name, adjusted_name in slots.ADJUSTED_COLUMNS.items():
        if adjusted_name in columns:
            weekly_columns[adjusted_name] = _scale_by_index(
                matched_rows[name].take(week_to_row), z_scores
            )

    def build_daily_column(name: str) -> pa.Array:
        if name == "calendar_date":
            return dates
        return (
            _take_dictionary_encoded(weekly_columns[name], day_to_week)
            if name in weekly_columns
            else _take_dictionary_encoded(matched_rows[name], day_to_row)
        )

    return pa.table({name: build_daily_column(name) for name in columns})


def fact_for_storage(
    flag_targets: DataFrame,
    index_maps: DataFrame,
    calendar: DataFrame,
    facilities: DataFrame,
    columns: tuple[str, ...] = slots.SLOT_COLUMNS,
    partitions: DataFrame | None = None,
) -> EncodedTable | DataFrame:
    """Expand :func:`slots.flag_targets` into slots, ready to be written partitioned by ``slots.PARTITION_COLUMNS``.

    ``partitions`` optionally limits the output to the listed periods and months. The task count scales with the number
    of ``facilities``. Falls back to a DataFrame if the calendar is too large to broadcast or Arrow lacks the codec.
    """
    spark = flag_targets.sparkSession
    month_blocks = slots.month_blocks(flag_targets, index_maps, calendar)
    codec = get_arrow_codec(spark)
    days = small_copy(calendar)
    if codec is None or days is None:
        if partitions is not None:
            month_blocks = month_blocks.join(
                partitions, list(slots.PARTITION_COLUMNS), "left_semi"
            )
        return slots.prepare_slots_for_write(
            month_blocks, calendar, columns, facilities
        )

    days = days.dropna(subset=["calendar_date", "month_no", "date_flag"]).coalesce(1)
    layouts = _month_layouts(days).toArrow()
    data_columns = [name for name in columns if name != _PERIOD]
    enriched = with_seasonal_indices(
        flag_targets, _indices_by_flag(index_maps, days)
    ).withColumns(slots.flag_columns())
    if partitions is not None:
        months_by_period = partitions.groupBy(_PERIOD).agg(
            collect_set(_MONTH).alias("months")
        )
        enriched = enriched.join(broadcast_if_small(months_by_period), _PERIOD)

    def encode_period_files(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sort_keys = [
            (name, "ascending")
            for name in ("regional_office", "facility_code", "date_flag")
        ]
        group = pa.concat_batches(list(batches)).sort_by(
            sort_keys, null_placement="at_start"
        )
        months = layouts[_MONTH].unique()
        if "months" in group.column_names:
            months = months.filter(pc.is_in(months, group["months"][0].values))
        for month in months:
            layout = pa.concat_batches(
                layouts.filter(pc.equal(layouts[_MONTH], month)).to_batches()
            )
            if len(month_slots := _build_month_slots(group, layout, data_columns)):
                yield pa.record_batch(
                    {
                        _PERIOD: [key[1]],
                        _MONTH: [month],
                        "content": [encode(month_slots, codec)],
                    }
                )

    add_package_to_worker_path(spark)
    num_buckets = slots.files_per_partition(spark, facilities.count())
    required_columns = {*columns, "special_period_search_key", "months"}
    bucketed = enriched.select(
        *(name for name in enriched.columns if name in required_columns),
        expr("index_book[date_flag] AS z_scores"),
        expr(f"pmod(hash(facility_code), {num_buckets}) AS share"),
    ).repartitionById(num_buckets, "share")
    part_files = bucketed.groupBy("share", _PERIOD).applyInArrow(
        encode_period_files, _PART_FILE_SCHEMA
    )
    return EncodedTable(
        part_files, slots.slots(month_blocks, calendar).select(*columns, _MONTH).schema
    )
