"""Date flags: the day categories used to segment traffic, results and targets."""

WEEKDAY = "平日"
REGULAR_WEEKEND = "通常土日"
THREE_DAY_HOLIDAY = "三連休"
BRIDGE_HOLIDAY = "飛び石祝日"
GOLDEN_WEEK = "GW"
OBON = "お盆"
NEW_YEAR = "正月"
YEAR_END = "年末"
BLACK_FRIDAY = "ブラックフライデー"

# Column name prefix for each date flag in wide tables.
FLAG_PREFIXES = {
    WEEKDAY: "weekday",
    REGULAR_WEEKEND: "regular_weekend",
    THREE_DAY_HOLIDAY: "three_day_holiday",
    BRIDGE_HOLIDAY: "bridge_holiday",
    GOLDEN_WEEK: "gw",
    OBON: "obon",
    NEW_YEAR: "new_year",
    YEAR_END: "year_end",
    BLACK_FRIDAY: "black_friday",
}


def get_flag_columns(template: str) -> dict[str, str]:
    """Map every flag to its column in a wide table, given a template such as ``"{}_decile_rank"``."""
    return {flag: template.format(prefix) for flag, prefix in FLAG_PREFIXES.items()}
