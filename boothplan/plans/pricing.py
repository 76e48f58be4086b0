"""Price-based event assignment (Lagrangian relaxation) using only scans, aggregations and small joins.

A *plan* is one office and month. It has a shadow price per yen and one per day, both measured in contracts. At fixed
prices the facilities are independent: each books its highest-surplus events, up to its limit. Each price is then
updated so that demand just fits the budget and goal, or the daily limit, based on a histogram of bids.

Many days and facilities are identical and would oscillate together. To break these ties, each event's worth is
perturbed by a deterministic hash. The perturbation decays with each iteration, as in the annealed scaling of an
assignment problem.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    desc,
    expr,
    floor,
    log2,
    map_from_entries,
    struct,
    zeroifnull,
)

from boothplan.operators.joins import materialize_lookup
from boothplan.plans.schedule import MAX_DAYS

# Maximum relative perturbation of an event's worth in each iteration.
SHIFTS = (0.5, 0.3, 0.2, 0.1, 0.05, 0.02)
CONSTRAINT_COLUMNS = ("daily_limit", "contract_goal", "budget")

_BUCKETS_PER_DOUBLING = 1024
# The yen price at which an offer breaks even. A zero-cost event is treated as costing 0.25 yen per contract.
_BREAK_EVEN_SQL = (
    "(offer.surplus + yen_price * offer.cost) / greatest(offer.cost, offer.worth / 4)"
)


def _with_offers(facilities: DataFrame, prices: DataFrame, shift: float) -> DataFrame:
    """Add ``offers``: each facility's events, sorted by descending ``surplus`` at its plan's prices."""
    jitter_sql = "xxhash64(facility_code, event.day) / pow(2, 63)"
    surplus_sql = f"event.worth * (1 + {shift}D * {jitter_sql}) - yen_price * event.cost - day_prices[event.day]"
    offers_sql = f"transform(events, event -> struct({surplus_sql} AS surplus, event.day, event.worth, event.cost))"
    return facilities.join(prices, "plan").withColumn(
        "offers", expr(f"sort_array({offers_sql}, false)")
    )


def _clearing_prices(
    bids: DataFrame, keys: Sequence[str], limits: Mapping[str, str]
) -> DataFrame:
    """Compute a ``price`` per key such that the bids above it satisfy the limits. Keys whose bids all fit are omitted.

    ``limits`` maps each limit column to the SQL expression that counts against it. Bids are pre-aggregated into narrow
    buckets before the shuffle, so the data a task receives per key does not grow with the number of bids.
    """
    demand_sums = [
        expr(f"sum({amount}) AS toward_{limit}") for limit, amount in limits.items()
    ]
    bucket = floor(log2("bid") * _BUCKETS_PER_DOUBLING).alias("band")
    descending_window = Window.partitionBy(*keys).orderBy(desc("band"))
    exceeds_limits = (
        F.sum(f"toward_{limit}").over(descending_window) > col(limit)
        for limit in limits
    )
    # Slightly above the bucket's upper bound, so that rounding error cannot admit any of its bids.
    clearing_price = F.pow(2, (F.max("band") + 1.000001) / _BUCKETS_PER_DOUBLING)
    return (
        bids.filter("bid > 0")
        .groupBy(*keys, *limits, bucket)
        .agg(*demand_sums)
        .withColumn("overflows", array_contains(array(*exceeds_limits), True))
        .filter("overflows")
        .groupBy(*keys)
        .agg(clearing_price.alias("price"))
    )


def _with_yen_price(plans: DataFrame, column_name: str, offers: DataFrame) -> DataFrame:
    """Set ``column_name`` to the yen price at which the ``offer`` rows stay within the budget and goal."""
    limits = {
        "budget": "CAST(offer.cost AS DECIMAL(28))",
        "contract_goal": "offer.worth",
    }
    prices = _clearing_prices(
        offers.withColumn("bid", expr(_BREAK_EVEN_SQL)), ["plan"], limits
    )
    return _update_price_column(plans, prices, column_name, zeroifnull("price"))


def _with_day_prices(plans: DataFrame, column_name: str, bids: DataFrame) -> DataFrame:
    """Set ``column_name`` to the prices at which the (``day``, ``bid``) rows stay within the daily limit."""
    prices = _clearing_prices(bids, ["plan", "day"], {"daily_limit": "1"})
    prices_by_day = prices.groupBy("plan").agg(
        map_from_entries(collect_list(struct("day", "price"))).alias("price")
    )
    return _update_price_column(
        plans,
        prices_by_day,
        column_name,
        expr(f"transform(sequence(0, {MAX_DAYS - 1}), d -> zeroifnull(price[d]))"),
    )


def _update_price_column(
    plans: DataFrame, prices: DataFrame, column_name: str, value: Column
) -> DataFrame:
    return materialize_lookup(
        plans.join(prices, "plan", "left").withColumn(column_name, value).drop("price"),
        "prices",
    )


def assign_bookings_by_price(
    facilities: DataFrame, plans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the facilities with their bookings, and the plans with their ``yen_price`` and ``day_prices``.

    ``facilities`` needs ``plan``, ``facility_code``, ``facility_limit`` and ``events``, an array of zero-based ``day``,
    ``worth`` and ``cost``. ``plans`` needs the ``CONSTRAINT_COLUMNS``. Bit d of the ``booked`` bitmask is set if the
    event on day d is booked. Bookings never exceed a limit or goal: any excess demand at the final prices is rejected.
    """
    prices = materialize_lookup(
        plans.selectExpr(
            "*", "0D yen_price", f"array_repeat(0D, {MAX_DAYS}) day_prices"
        ),
        "prices",
    )
    top_offers_sql = "slice(offers, 1, facility_limit)"
    for shift in SHIFTS:
        facility_offers = _with_offers(facilities, prices, shift)
        prices = _with_yen_price(
            prices,
            "yen_price",
            facility_offers.selectExpr("*", f"explode({top_offers_sql}) AS offer"),
        )
        # A facility's bid for a day is its gain on that day minus the surplus of its next-best alternative.
        opportunity_cost_sql = "greatest(get(offers, facility_limit - int(place >= facility_limit)).surplus, 0)"
        offers = _with_offers(facilities, prices, shift).selectExpr(
            "*", "posexplode(offers) AS (place, offer)"
        )
        bids = offers.selectExpr(
            "*",
            "offer.day",
            f"offer.surplus + day_prices[offer.day] - {opportunity_cost_sql} AS bid",
        )
        prices = _with_day_prices(prices, "day_prices", bids)

    profitable_sql = f"filter({top_offers_sql}, offer -> offer.surplus > 0)"
    offers = _with_offers(facilities, prices, SHIFTS[-1]).selectExpr(
        "*", f"explode({profitable_sql}) AS offer"
    )
    prices = _with_day_prices(
        prices, "day_bars", offers.selectExpr("*", "offer.day", "offer.surplus AS bid")
    )
    within_daily_limit_sql = (
        f"filter({profitable_sql}, offer -> offer.surplus > day_bars[offer.day])"
    )
    offers = _with_offers(facilities, prices, SHIFTS[-1]).selectExpr(
        "*", f"explode({within_daily_limit_sql}) AS offer"
    )
    prices = _with_yen_price(prices, "yen_bar", offers)
    accepted_sql = (
        f"filter({within_daily_limit_sql}, offer -> {_BREAK_EVEN_SQL} > yen_bar)"
    )
    booked_mask_sql = f"aggregate({accepted_sql}, 0L, (days, offer) -> days | shiftleft(1L, offer.day)) AS booked"
    bookings = _with_offers(facilities, prices, SHIFTS[-1]).selectExpr(
        *facilities.columns, booked_mask_sql
    )
    return bookings, prices.drop("day_bars", "yen_bar")
