"""Set reconciliation: find the few rows that differ between two tables from a fixed-size sketch of each.

The sketch is an invertible Bloom lookup table (Eppstein et al., "What's the Difference?", 2011). Every row adds its
key, a 62-bit hash, to three cells. Subtracting two sketches cancels all common rows. Decoding then peels the result:
a pure cell (one with a single distinct key) yields that key, and removing the key can make other cells pure. A sketch
can be stored or sent in place of its table, and the sketches of a table's partitions sum to that of the whole table.
Each side is then filtered by the decoded keys.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
)

from boothplan.errors import InvalidInputError
from boothplan.functions.numbers import WIDE_INTEGER
from boothplan.operators.compare import (
    row_hashes,
    union_sides,
    unmatched_rows,
    count_rows_by_side,
)
from boothplan.operators.digests import compare_by_digests
from boothplan.operators.logical_types import in_common_form
from boothplan.operators.small import (
    MAX_SMALL_ROWS,
    collect_small,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

_HALF_BITS = 31
_HALF_MASK = (1 << _HALF_BITS) - 1
_SUM_COLUMNS = ("copies", "highs", "lows", "products")


@dataclass(frozen=True)
class DifferenceSketch:
    """Builds sketches that recover the keys of up to about ``capacity`` differing rows, not counting duplicates."""

    capacity: int = 10_000

    def __post_init__(self):
        if not 0 < 3 * self._width <= MAX_SMALL_ROWS:
            raise InvalidInputError(
                f"A sketch for {self.capacity} rows would not have 1 to {MAX_SMALL_ROWS} cells."
            )

    @property
    def _width(self) -> int:
        """The cell count of each of the three subtables. Peeling needs 1.23 cells per key, and more for few keys."""
        return self.capacity // 2 + 8

    def _cells[Number: (int, Column)](self, high: Number, low: Number) -> list[Number]:
        """Return a key's three cell indexes, using the same arithmetic in Spark and in Python."""
        hashes = (high, low, high * low % _HALF_MASK)
        return [
            subtable * self._width + value % self._width
            for subtable, value in enumerate(hashes)
        ]

    @staticmethod
    def key(df: DataFrame) -> Column:
        """Return the 62-bit hash key of each row."""
        return shiftrightunsigned(row_hashes(df.columns)[0], 64 - 2 * _HALF_BITS)

    def of(self, df: DataFrame) -> DataFrame:
        """Build a sketch: per ``cell``, the key count and the sums of the high halves, low halves and their products."""
        key = col("key")
        high = shiftright(key, _HALF_BITS)
        low = key.bitwiseAND(_HALF_MASK)
        terms = dict(zip(_SUM_COLUMNS, (lit(1), high, low, high * low)))
        return (
            df.select(self.key(df).alias("key"))
            .select("key", explode(array(*self._cells(high, low))).alias("cell"))
            .groupBy("cell")
            .agg(
                *(
                    F.sum(term.cast(WIDE_INTEGER)).alias(name)
                    for name, term in terms.items()
                )
            )
        )

    def differing_keys(
        self, left: DataFrame, right: DataFrame
    ) -> dict[int, int] | None:
        """Decode two sketches into each differing key's left count minus right count; None if too many keys differ."""
        negated = right.withColumns({name: -col(name) for name in _SUM_COLUMNS})
        diff_df = (
            left.unionByName(negated)
            .groupBy("cell")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        nonzero_cells = collect_small(
            diff_df.filter(" OR ".join(f"{name} != 0" for name in _SUM_COLUMNS)),
            "sketch cells",
        )
        cells = {cell: list(map(int, sums)) for cell, *sums in nonzero_cells}
        decoded, pending = {}, list(cells)
        while pending:
            count, high_sum, low_sum, product_sum = sums = cells.get(
                cell := pending.pop(), (0, 0, 0, 0)
            )
            if (
                not count
                or high_sum % count
                or low_sum % count
                or high_sum * low_sum != product_sum * count
            ):
                continue
            high, low = high_sum // count, low_sum // count
            if (
                cell in self._cells(high, low)
                and (key := high << _HALF_BITS | low) not in decoded
            ):
                decoded[key] = count
                for key_cell in self._cells(high, low):
                    cells[key_cell] = [
                        total - delta
                        for total, delta in zip(cells.get(key_cell, (0, 0, 0, 0)), sums)
                    ]
                    pending.append(key_cell)
        return None if any(map(any, cells.values())) else decoded


def differing_rows(
    left: DataFrame, right: DataFrame, sketch: DifferenceSketch = DifferenceSketch()
) -> DataFrame:
    """Return the ``unmatched_rows`` of two tables, compared using the left table's logical types.

    If the difference fits in the sketches, only the differing rows are shuffled. An overflow is detected, and the
    comparison then falls back to digests, with the same result.
    """
    left, right = in_common_form(left, right)
    keys = sketch.differing_keys(sketch.of(left), sketch.of(right))
    if keys is None:
        log.info(
            "More rows differ than a sketch for %d can tell. Comparing by digests.",
            sketch.capacity,
        )
        return unmatched_rows(compare_by_digests(left, right).tallies)
    keys_df = broadcast(
        create_small_dataframe(left.sparkSession, zip(keys), "_key long")
    )
    candidates_df = (
        union_sides(left, right)
        .withColumn("_key", sketch.key(left))
        .join(keys_df, "_key", "left_semi")
    )
    return unmatched_rows(
        count_rows_by_side(
            candidates_df, left.columns, col("_is_left"), ~col("_is_left")
        )
    )
