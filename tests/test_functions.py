"""Tests for the scalar column functions, using hand-picked values and exact arithmetic as the reference."""

import math
import random
import struct
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth

from boothplan.functions import cells, dates, floats, numbers, text, weekdays
from boothplan.functions.folding import normalize_name
from boothplan.operators.small import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input to its result.

    Each input is a single value for column ``a`` or a tuple of values for columns ``a`` and ``b``.
    """

    def evaluate_expression(expression, inputs, schema="a string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        results = (
            create_small_dataframe(spark, rows, schema).select(expression).collect()
        )
        return {value: result[0] for value, result in zip(inputs, results, strict=True)}

    return evaluate_expression


def test_trim_unicode_removes_only_leading_and_trailing_whitespace(evaluate):
    expected = {
        "\N{IDEOGRAPHIC SPACE}a b\t\n": "a b",
        "\xa0\x85a": "a",
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
    }
    assert evaluate(text.trim_unicode("a"), expected) == expected


def test_whitespace_list_matches_unicode_standard():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = filter(str.isspace, map(chr, range(0x10000)))
    assert list(text.UNICODE_WHITE_SPACE) == [
        space for space in spaces if space not in separators
    ]


def test_nullify_spreadsheet_errors_requires_exact_match(evaluate):
    expected = {
        "#N/A": None,
        "#DIV/0!": None,
        " #N/A": " #N/A",
        "#n/a": "#n/a",
        "": "",
        None: None,
    }
    assert evaluate(text.nullify_spreadsheet_errors("a"), expected) == expected


def test_concat_ws_strict_returns_null_if_any_input_is_null(evaluate):
    expected = {("x", 4): "x_4", ("x", None): None}
    assert (
        evaluate(text.concat_ws_strict("_", "a", "b"), expected, "a string, b bigint")
        == expected
    )


@pytest.mark.parametrize("ascii_only", [False, True])
def test_folder_names_are_path_safe_and_unique(evaluate, ascii_only):
    names = evaluate(
        text.to_safe_folder_name("a", ascii_only),
        ["", " ", "..", "../x", "x", "X", "央都", "長" * 500],
    ).values()
    assert len({name.lower() for name in names}) == 8
    assert "".join(names).isascii() == ascii_only
    assert all(
        len(name.encode()) < 200 and not set(name) & set("/. ") for name in names
    )


def test_normalize_name_ignores_case_width_unicode_form_and_whitespace(evaluate):
    variants = [
        "ＭＡＬＬ ガ",
        "mall\tｶﾞ",
        "Mallカ\N{COMBINING KATAKANA-HIRAGANA VOICED SOUND MARK}",
    ]
    assert set(evaluate(normalize_name("a"), variants).values()) == {"mallガ"}


def test_parse_whole_number(evaluate):
    expected = {
        "1,234": 1234,
        " 1，5 ": 15,
        "2.5": 3,
        "-2.5": -3,
        "2.49996": 2,
        "+007": 7,
        "0." + "4" * 60: 0,
    }
    expected |= {"9" * 18 + ".5": 10**18} | dict.fromkeys(
        ["1" * 19, "１", "1e3", ".5", "5.", "", None]
    )
    assert evaluate(numbers.parse_whole_number("a"), expected) == expected


def test_parse_quantity_extracts_leading_number(evaluate):
    expected = {"33,922㎡": 33922.0, "3～4": 3.0, "1.5坪": 1.5, "約3": None, None: None}
    assert evaluate(numbers.parse_quantity("a"), expected) == expected


def test_parse_boolean(evaluate):
    expected = dict.fromkeys([" TRUE ", "1", "1.0"], True) | dict.fromkeys(
        ["false", "0", "0.0"], False
    )
    expected |= dict.fromkeys(["yes", "1.00", "truely", "", None])
    assert evaluate(numbers.parse_boolean("a"), expected) == expected


def test_division_by_zero_returns_zero_and_preserves_null(evaluate):
    expected = {(1, 4): 0.25, (3, 0): 0.0, (None, 0): None}
    assert (
        evaluate(numbers.divide_or_zero("a", "b"), expected, "a bigint, b bigint")
        == expected
    )


def test_rounded_division_matches_exact_arithmetic(evaluate):
    pairs = [
        (a, b) for a in [*range(-12, 13), 407, 2**62 + 1] for b in (-4, 1, 2, 3, 4, 22)
    ]
    half_away = {
        (a, b): int((Decimal(a) / b).to_integral_value(ROUND_HALF_UP)) for a, b in pairs
    }
    assert (
        evaluate(numbers.divide_half_away("a", "b"), pairs, "a bigint, b bigint")
        == half_away
    )
    half_even = {(a, b): round(Fraction(a, b)) for a, b in pairs} | {
        (5, 0): None,
        (None, 2): None,
    }
    assert (
        evaluate(numbers.divide_half_even("a", "b"), half_even, "a bigint, b bigint")
        == half_even
    )


def test_long_divide_orders_fractions_beyond_double_precision(evaluate):
    big = 10**17
    ascending = [
        (-3, 2),
        (1, -3),
        (0, 5),
        (big - 2, big - 1),
        (big - 1, big),
        (1, 1),
        (big + 1, big),
    ]
    digits = evaluate(
        numbers.long_divide("a", "b"), [*ascending, (-2, 6)], "a bigint, b bigint"
    )
    assert all(
        digits[low] < digits[high]
        for low, high in zip(ascending, ascending[1:], strict=False)
    )
    assert digits[-2, 6] == digits[1, -3]


def test_long_divide_does_not_overflow_on_large_hot_key_sums(evaluate):
    fraction = (Decimal(13 * 10**35), Decimal(4 * 10**35))
    digits = evaluate(
        numbers.long_divide("a", "b"), [fraction], "a decimal(38,0), b decimal(38,0)"
    )
    assert digits[fraction] == [3, 25 * 10**16, 0, 0, 0]


def test_long_divide_is_exact_for_large_divisors(evaluate):
    divisors = [10**power - offset for power in (18, 21, 35) for offset in (0, 1)]
    fractions = [(Decimal(divisor - 1), Decimal(divisor)) for divisor in divisors]
    digits = evaluate(
        numbers.long_divide("a", "b"), fractions, "a decimal(38,0), b decimal(38,0)"
    )
    for a, b in fractions:
        assert digits[a, b] == [
            int(a) * 10 ** (18 * group) // int(b) % 10**18 for group in range(5)
        ]


def test_long_divide_returns_same_digits_for_equivalent_fractions(evaluate):
    fractions = [
        (-22, 7),
        (5, -11),
        (9 * 10**12 - 1, 9 * 10**12),
        (9 * 10**12, 9 * 10**12 + 1),
        (2**63 - 1, 3),
    ]
    scaled_to_original = {
        (Decimal(a * factor), Decimal(b * factor)): (a, b)
        for a, b in fractions
        for factor in (1, 7, 10**13)
    }
    digits = evaluate(
        numbers.long_divide("a", "b"),
        scaled_to_original,
        "a decimal(38,0), b decimal(38,0)",
    )
    for scaled, (a, b) in scaled_to_original.items():
        assert digits[scaled] == [
            (1 if a * b > 0 else -1)
            * (abs(a) * 10 ** (18 * group) // abs(b) % 10 ** (18 if group else 19))
            for group in range(5)
        ]


def test_scale_by_index_avoids_floating_point_error(evaluate):
    expected = {
        (45, 0.7): 32,
        (5, 1.1): 6,
        (-15, 0.9): -14,
        (None, 1.0): None,
        (3, None): None,
    }
    expected[10**18 + 5, 1.5] = 15 * 10**17 + 8
    assert (
        evaluate(numbers.scale_by_index("a", "b"), expected, "a bigint, b double")
        == expected
    )


def test_double_to_ordinal_matches_ieee754_bit_pattern(evaluate):
    powers = [2.0**exponent for exponent in range(-1074, 1024, 7)] + [
        2.0**-1022,
        2.0**1023,
    ]
    values = {
        value
        for power in powers
        for value in (math.nextafter(power, 0), power, math.nextafter(power, math.inf))
    }
    values |= {math.nextafter(math.inf, 0), 0.3}
    bits = {value: struct.unpack("q", struct.pack("d", value))[0] for value in values}
    expected = {
        sign * value: sign * bits[value] for value in values for sign in (1, -1)
    }
    assert evaluate(floats.double_to_ordinal("a"), expected, "a double") == expected


def test_ulp_distance(evaluate):
    largest = math.nextafter(math.inf, 0)
    expected = {
        (0.1 + 0.2, 0.3): 1,
        (0.0, -0.0): 0,
        (5e-324, -5e-324): 2,
        (largest, -largest): 2 * (2047 * 2**52 - 1),
    }
    assert (
        evaluate(floats.ulp_distance("a", "b"), expected, "a double, b double")
        == expected
    )


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_round_binary_exact_matches_exact_decimal_rounding(evaluate, decimals):
    rng = random.Random(decimals)
    values = [step / 200 for step in range(-900, 1600)] + [
        rng.uniform(0, 1e6) for _ in range(200)
    ]
    expected = {
        value: float(Decimal(value).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))
        for value in values
    }
    assert (
        evaluate(floats.round_binary_exact("a", decimals), values, "a double")
        == expected
    )


def test_parse_date(evaluate):
    expected = dict.fromkeys(
        ["2026/4/1", " 2026-04-01\n", "2026年4月1日", "2026年4/1"], date(2026, 4, 1)
    )
    expected |= dict.fromkeys(
        [
            "2026/2/29",
            "2026/13/1",
            "0000/1/1",
            "26/4/1",
            "2026/4/1 9:00",
            "２０２６/4/1",
            None,
        ]
    )
    assert evaluate(dates.parse_date("a"), expected) == expected


def test_week_of_month_starts_on_monday(evaluate):
    expected = {
        date(2025, 6, 1): 1,
        date(2025, 6, 2): 2,
        date(2025, 6, 30): 6,
        date(2025, 9, 7): 1,
    }
    assert evaluate(dates.week_of_month("a"), expected, "a date") == expected


def test_month_key_inference_from_sheet_names(evaluate):
    expected = {
        "2025.11（更新済）": ("202511", True),
        "20251101": ("202511", True),
        "2025.1": ("202501", False),
        " 2025 - 11": ("202511", False),
        "v2 第3版": ("23", False),
        "メモ": ("", False),
    }
    assert (
        evaluate(
            F.struct(dates.infer_month_key("a"), dates.is_month_sheet("a")), expected
        )
        == expected
    )


def test_period_key_name_and_month_count(evaluate):
    fields = F.struct(
        dates.period_key("a", "b"),
        dates.format_period_name("a", "b"),
        dates.count_months_inclusive("a", "b"),
    )
    expected = {
        (date(2025, 10, 31), date(2026, 2, 1)): (
            "2025_10_2026_02",
            "2025年10月\N{WAVE DASH}2026年2月",
            5,
        )
    }
    assert evaluate(fields, expected, "a date, b date") == expected


def test_cell_classification_and_parsing(evaluate):
    expected = {
        " 12 ": ("number", 12),
        "1,234": ("number", 1234),
        "2.49996": ("number", 3),
        "なし": ("zero_word", 0),
    }
    expected |= dict.fromkeys(["＠", "@", " 中止", "確認中"], ("status", None)) | {
        " ": ("empty", None)
    }
    expected |= dict.fromkeys(["不明", "１２", "1，234", "5\n"], ("unreadable", None))
    assert (
        evaluate(
            F.struct(cells.classify_cell("a"), cells.parse_cell_value("a")), expected
        )
        == expected
    )


def test_strict_cell_parsing_rejects_numbers_stored_as_text(evaluate):
    stored_as_number = col("b")
    fields = F.struct(
        cells.is_valid_cell_strict("a", stored_as_number),
        cells.parse_cell_value_strict("a", stored_as_number),
    )
    expected = {
        ("2.5", True): (True, 2.5),
        ("2", False): (False, None),
        ("\tなし", None): (True, 0.0),
    }
    assert evaluate(fields, expected, "a string, b boolean") == expected


@pytest.mark.parametrize(
    ("pattern", "open_days"),
    [
        ("土日", [9, 10]),
        ("土日祝", [5, 9, 10]),
        ("土曜日・祝日", [5, 9]),
        ("平日のみ", [4, 6, 7, 8]),
        ("水～土", [6, 7, 8, 9]),
        ("金〜月、水", [4, 6, 8, 9, 10]),
        ("全日", range(4, 11)),
        ("応相談", range(4, 11)),
        (None, range(4, 11)),
    ],
)
def test_open_day_patterns_with_tuesday_holiday(evaluate, pattern, open_days):
    week = [(pattern, date(2026, 5, day)) for day in range(4, 11)]
    is_open = weekdays.is_open_on(
        weekdays.parse_open_days("a"), "b", dayofmonth("b") == 5
    )
    results = evaluate(is_open, week, "a string, b date")
    assert [day.day for (_, day), result in results.items() if result] == list(
        open_days
    )
