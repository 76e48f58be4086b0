"""Test the DataFrame operators against brute-force references on data with skewed keys, ties and nulls."""

import itertools
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, dayofmonth, desc, lit, repeat

from boothplan.errors import InvalidInputError
from boothplan.operators import compare, joins, small
from boothplan.operators.fuzzy import match_within_one_edit
from boothplan.operators.graphs import resolve_chain_ends, connected_components
from boothplan.operators.kmeans import KMeans
from boothplan.operators.percentiles import describe_values, integer_percentiles
from boothplan.operators.ranking import nth_smallest, with_rank, with_row_number
from boothplan.operators.reshape import DayColumns, pivot_labels, unpivot_labels
from boothplan.operators.small import create_small_dataframe
from tests.comparison import (
    assert_rows,
    edit_distance,
    get_physical_plan,
    collect_row_counts,
)


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    choice = random.Random(3).choice
    values = [None, *range(-20, 20), *range(10**6, 10**6 + 20), 2**60, 2**60 + 1]
    return [
        (
            row_id,
            choice(["a", "a", "b", None]),
            choice([7, choice(values), choice(values)]),
        )
        for row_id in range(600)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return create_small_dataframe(
        spark, skewed_rows, "id int, team string, value bigint"
    )


def test_only_small_dataframes_are_broadcast(spark):
    df = spark.range(10**8)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(small.broadcast_if_small(df.limit(9).distinct()), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(small.broadcast_if_small(df), "id")
    )
    assert small.small_copy(spark.range(20).select(repeat(lit("x"), 10**6))) is None


@pytest.mark.parametrize(
    "wide", ["text", "binary(text)", "array(text)", "map(1, struct(text))"]
)
def test_small_copy_rejects_wide_rows_without_collecting_them(spark, monkeypatch, wide):
    df = (
        spark.range(40)
        .selectExpr("repeat(string(id % 10), 1000000) AS text")
        .selectExpr(wide)
    )
    collected, to_arrow = [], type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(to_arrow(self)) or collected[-1],
    )
    assert small.small_copy(df) is None
    assert 0 < sum(table.nbytes for table in collected) < 10_000


@pytest.mark.parametrize(("length", "count"), [(1, 3), (5000, 3), (1, 0)])
def test_small_copy_preserves_schema_and_rows(spark, length, count):
    rows = [
        (1, "長" * length, date(2026, 1, 1), [1, None]),
        (2, None, None, None),
        (2, None, None, None),
    ][:count]
    df = create_small_dataframe(
        spark, rows, "bytes int not null, `a.b` string, row date, c0 array<int>"
    )
    copy = small.small_copy(df)
    assert (copy.schema, list(map(tuple, copy.collect()))) == (df.schema, rows)


def test_collect_small_raises_above_max_rows(spark):
    with pytest.raises(InvalidInputError, match="more than 5 months"):
        small.collect_small(spark.range(6), "months", max_rows=5)


@pytest.mark.parametrize("max_inlined", [100, 1])
def test_cross_join_small_avoids_cartesian_and_nested_loop_joins(spark, max_inlined):
    rows = [
        ('a"', date(2026, 1, 1)),
        (None, None),
        (None, None),
        ("", date(2026, 1, 2)),
    ]
    joined = joins.cross_join_small(
        spark.range(3),
        create_small_dataframe(spark, rows, "name string, day date"),
        max_inlined,
    )
    assert_rows(joined, [(row_id, *row) for row_id in range(3) for row in rows])
    plan = get_physical_plan(joined)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_range_join_handles_overlaps_and_inclusive_bounds(spark):
    days = [date(2026, 1, day) for day in range(1, 6)]
    ranges = [
        ("early", days[0], days[2]),
        ("late", days[2], days[3]),
        ("reversed", days[4], days[0]),
    ]
    matched = joins.join_date_ranges(
        create_small_dataframe(spark, zip([*days, None]), "day date"),
        "day",
        create_small_dataframe(spark, ranges, "name string, first date, last date"),
        "first",
        "last",
    )
    expected = [("early", 1), ("early", 2), ("early", 3), ("late", 3), ("late", 4)]
    assert_rows(matched.select("name", dayofmonth("day")), expected)


@pytest.mark.parametrize("max_small_rows", [50_000, 1])
def test_range_join_matches_brute_force_with_bounded_bins_per_range(
    spark, monkeypatch, max_small_rows
):
    monkeypatch.setattr(small, "MAX_SMALL_ROWS", max_small_rows)
    rng = random.Random(5)
    epoch = date(1970, 1, 1)
    captured_bins = []
    monkeypatch.setattr(
        joins,
        "small_copy",
        lambda bins: captured_bins.append(bins) or small.small_copy(bins),
    )
    starts = [epoch + timedelta(rng.randrange(-1500, 1500)) for _ in range(33)]
    lengths = [-1, 0, 1, 31, 32, 33, 365, 1023, 1024, 1025, 40_000] * 3
    ranges = [
        *((start, start + timedelta(length)) for start, length in zip(starts, lengths)),
        (epoch, date.max),
    ]
    days = [
        bound + timedelta(offset)
        for bounds in ranges[:-1]
        for bound in bounds
        for offset in (-1, 0, 1)
    ] + [date.max]
    ranges_df = create_small_dataframe(
        spark, [*ranges, (None, epoch), (epoch, None)], "first date, last date"
    )
    matched = joins.join_date_ranges(
        create_small_dataframe(spark, zip([*days, None]), "day date"),
        "day",
        ranges_df,
        "first",
        "last",
    )
    assert_rows(
        matched,
        [
            (day, first, last)
            for day in days
            for first, last in ranges
            if first <= day <= last
        ],
    )
    assert max(
        collect_row_counts(captured_bins[0], "first", "last").values()
    ) <= 33 and "NestedLoop" not in get_physical_plan(matched)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_small_rows", [100, 1])
def test_lookup_join_matches_plain_join_when_broadcast_or_salted(
    spark, skewed, monkeypatch, how, max_small_rows
):
    monkeypatch.setattr(small, "MAX_SMALL_ROWS", max_small_rows)
    lookup = create_small_dataframe(
        spark, [("a", 1), ("a", 1), ("c", 2), (None, 3)], "team string, mark int"
    )
    assert collect_row_counts(
        joins.join_lookup(skewed, lookup, "team", how, ["id"])
    ) == collect_row_counts(skewed.join(lookup, "team", how))


def test_day_columns_are_found_by_name(spark):
    schema = "id int, `2026-04-02` int, d_2026_04_01 int, `2026-04-02#2` int, `2026-02-30` int, `x2026-04-03` int"
    wide = create_small_dataframe(
        spark, [(1, 2, None, 3, 4, 5), (2, None, 0, None, 4, 5)], schema
    )
    long = DayColumns.of(wide, "int").unpivot(wide, ["id"], "day", "cell")
    assert_rows(
        long,
        [(1, 2, date(2026, 4, 2)), (1, 3, date(2026, 4, 2)), (2, 0, date(2026, 4, 1))],
    )
    assert (
        DayColumns.of(wide.select("id"), "int")
        .unpivot(wide, ["id"], "day", "cell")
        .isEmpty()
    )


def test_unpivot_and_pivot_round_trip(spark):
    wide = create_small_dataframe(
        spark, [(1, 5, None), (None, 6, 7)], "id int, x int, y int"
    )
    columns = {"平日": "x", "a`b": "y"}
    long = unpivot_labels(wide, ["id"], columns, "label", "value")
    assert collect_row_counts(
        pivot_labels(long, ["id"], "label", {"value": columns})
    ) == collect_row_counts(wide)


@pytest.mark.parametrize("descending", [False, True])
def test_rank_matches_brute_force(skewed, skewed_rows, descending):
    def compute_rank_and_size(team, value):
        group_values = [
            other
            for _, other_team, other in skewed_rows
            if other_team == team and other is not None
        ]
        if value is None:
            return None, None
        return 1 + sum(
            other > value if descending else other < value for other in group_values
        ), len(group_values)

    ranked = with_rank(
        skewed, ["team"], ["value"], "place", descending=descending, size_name="size"
    )
    assert_rows(
        ranked, [(*row, *compute_rank_and_size(*row[1:])) for row in skewed_rows]
    )


def test_row_numbers_follow_sort_order_within_each_group(skewed, skewed_rows):
    group_sizes = Counter(team for _, team, _ in skewed_rows)
    row_numbers = Counter()
    expected = []
    for row in sorted(skewed_rows, key=lambda row: (row[0] % 2, -row[0])):
        row_numbers[row[1]] += 1
        expected.append((*row, row_numbers[row[1]], group_sizes[row[1]]))
    numbered = with_row_number(
        skewed, ["team"], [col("id") % 2, desc("id")], "place", "size"
    )
    assert_rows(numbered.select(*skewed.columns, "place", "size"), expected)


@pytest.mark.parametrize("n", [1, 22, 64, 65, 10**15])
def test_nth_smallest_returns_value_for_groups_with_at_least_n_rows(
    skewed, skewed_rows, n
):
    ids_by_team = {
        team: sorted(row[0] for row in skewed_rows if row[1] == team)
        for _, team, _ in skewed_rows
    }
    expected = [
        (team, ids[n - 1]) for team, ids in ids_by_team.items() if len(ids) >= n
    ]
    assert_rows(nth_smallest(skewed, ["team"], "id", lit(n)), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_adaptive_salted_join_matches_plain_join(spark, skewed, how):
    lookup = create_small_dataframe(
        spark, [("a", 1), ("a", 1), ("c", 2), (None, 3)], "team string, mark int"
    )
    joined = joins.join_adaptive_salted(skewed, lookup, "team", how, ["id"])
    assert collect_row_counts(joined) == collect_row_counts(
        skewed.join(lookup, "team", how)
    )


def test_percentiles_interpolate_exactly(spark, skewed_rows):
    rows = [
        *skewed_rows,
        (0, "single", -3),
        (0, "pair", -2),
        (0, "pair", -3),
        (0, "void", None),
    ]
    percents = (0, 10, 25, 50, 99, 100)

    def percentile(values, percent):
        index, fraction = divmod(Fraction((len(values) - 1) * percent, 100), 1)
        exact = values[index] + (
            fraction and fraction * (values[index + 1] - values[index])
        )
        return int(exact + Fraction(1 if exact > 0 else -1, 2))

    expected = []
    for team in {row[1] for row in rows}:
        values = sorted(
            value
            for _, row_team, value in rows
            if row_team == team and value is not None
        )
        expected.append(
            (
                team,
                len(values),
                *(
                    percentile(values, percent) if values else None
                    for percent in percents
                ),
            )
        )
    df = create_small_dataframe(spark, rows, "id int, team string, value bigint")
    assert_rows(integer_percentiles(df, ["team"], "value", percents), expected)


@pytest.mark.parametrize("count", [1, 100, 101])
def test_describe_values_handles_doubles_of_mixed_magnitude(spark, count):
    rng = random.Random(count)
    values = [rng.uniform(-1, 3) * 10.0 ** rng.randint(-20, 3) for _ in range(count)]
    stats = describe_values(
        create_small_dataframe(spark, zip([*values, None]), "value double"), [], "value"
    ).first()
    expected = (
        count,
        statistics.mean(values),
        min(values),
        max(values),
        statistics.median(values),
    )
    assert tuple(stats) == pytest.approx(expected, rel=1e-12, abs=0)


def test_resolve_chain_ends_finds_terminal_nodes_and_detects_cycles(spark):
    long_chain = {node: node + 1 for node in range(70)}
    cycles = {100: 101, 101: 100, 102: 100} | {
        200 + node: 200 + (node + 1) % 37 for node in range(37)
    }
    ends = resolve_chain_ends(
        create_small_dataframe(
            spark, (long_chain | cycles).items(), "node int, successor int"
        )
    )
    assert_rows(
        ends,
        [(node, 70, 70 - node) for node in long_chain]
        + [(node, None, None) for node in cycles],
    )


@pytest.mark.parametrize("seed", range(3))
def test_connected_components_match_naive_union_find(spark, seed):
    rng = random.Random(seed)
    path = rng.sample(range(1000, 1060), 60)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges += [
        *itertools.pairwise(path),
        *((600, leaf) for leaf in range(550, 650)),
        (999, 999),
        *edges[:5],
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    components = connected_components(
        create_small_dataframe(spark, edges, "node int, neighbour int")
    )
    assert_rows(
        components,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_fuzzy_match_agrees_with_pairwise_edit_distance(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("ab𠮷", repeat=length)
    ]
    entries = list(enumerate(["", *random.Random(1).choices(words, k=60)]))
    expected = []
    for word in [*words, "xyz"]:
        candidates = [
            (distance, entry_id)
            for entry_id, entry in entries
            if (distance := edit_distance(word, entry)) <= 1
        ]
        expected += [(word, len(candidates), *min(candidates))] if candidates else []
    texts = create_small_dataframe(spark, zip([*words, *words, "xyz"]), "text string")
    matches = match_within_one_edit(
        texts, create_small_dataframe(spark, entries, "entry_id int, text string")
    )
    assert_rows(matches, expected)


def test_fuzzy_match_finds_edit_at_end_of_long_string(spark):
    prefix = "長い名前" * 500
    entries = create_small_dataframe(
        spark, [(1, prefix + "xy"), (2, prefix + "x")], "entry_id int, text string"
    )
    assert_rows(
        match_within_one_edit(
            create_small_dataframe(spark, [(prefix,)], "text string"), entries
        ),
        [(prefix, 1, 1, 2)],
    )


def test_row_comparison_counts_duplicates_and_treats_error_strings_as_null(spark):
    schema = "name string, value double"
    left = create_small_dataframe(
        spark, [("a", 1.0), ("a", 1.0), ("#N/A", 0.1 + 0.2), ("", float("nan"))], schema
    )
    right = create_small_dataframe(
        spark, [("a", 1.0), (None, 0.3), (None, None)], schema
    )
    row_counts = compare.compare_row_counts(left, right)
    assert_rows(compare.summarize_matches(row_counts), [(4, 3, 2, 2, 1, False)])
    assert_rows(
        compare.unmatched_rows(row_counts),
        [("left", "a", 1.0, 1), ("left", "", None, 1), ("right", None, None, 1)],
    )


def test_fingerprints_distinguish_multisets(spark):
    tables = {
        "base": [("a", None), ("b", "c")],
        "same": [("b", "c"), ("a", "#REF!")],
        "moved null": [(None, "a"), ("b", "c")],
        "empty text": [("a", ""), ("b", "c")],
        "moved letter": [("a", None), ("bc", "")],
        "crossed": [("a", "c"), ("b", None)],
        "first thrice": [("a", None)] * 3 + [("b", "c")],
        "second thrice": [("a", None)] + [("b", "c")] * 3,
    }
    rows = [(name, *row) for name, table in tables.items() for row in table]
    df = create_small_dataframe(spark, rows, "name string, x string, y string")
    fingerprints = {
        row.name: row.fingerprint
        for row in compare.fingerprints(df, ["x", "y"], ["name"]).collect()
    }
    assert fingerprints["base"] == fingerprints["same"]
    assert len(set(fingerprints.values())) == len(tables) - 1


def test_column_differences_by_key(spark):
    left = create_small_dataframe(
        spark,
        [(1, 5), (2, 5), (3, None), (4, None), (5, 1), (6, 0)],
        "id int, value bigint",
    )
    right = create_small_dataframe(
        spark,
        [(1, 5), (2, 8), (3, None), (4, 2), (5, 0), (7, 0)],
        "id int, value bigint",
    )
    differences = compare.column_differences(
        compare.join_sides_by_key(left, right, ["id"]), ["value"]
    )
    assert_rows(differences, [("value", 5, 3, 1, 0.6, 3, 2.0)])
    presence = collect_row_counts(
        compare.join_sides_by_key(left, right, ["id"], "full"), "presence"
    )
    assert presence == {("both",): 5, ("left_only",): 1, ("right_only",): 1}


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_kmeans_uses_one_cluster_per_distinct_point_up_to_k(spark, distinct_points):
    rows = [([0.1, 0.1],)] * 20 + [
        ([float(x), 0.3],) for x in range(1, distinct_points)
    ]
    points = create_small_dataframe(spark, rows, "point array<double>")
    clustered = (
        KMeans(k=4, dimensions=2)
        .fit(points, points.withColumn("cluster_no", lit(0)))
        .collect()
    )
    assert {row.cluster_no for row in clustered} == set(range(distinct_points))
    assert max(row.distance for row in clustered) < 1e-12
