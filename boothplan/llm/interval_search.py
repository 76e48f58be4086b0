"""Top-k retrieval within one index shard, using best-first search over row intervals.

A sparse table over each posting list (Bender and Farach-Colton, "The LCA Problem Revisited", 2000) gives a term's
maximum impact within any interval in constant time. Summed over a query's terms, these maxima give an upper bound on
every score in the interval. The intervals with the highest bounds are split at their highest-impact row (the pivot),
which is scored; intervals that cannot improve the current top k are pruned. The search is vectorized across queries.
"""

from typing import NamedTuple

import numpy as np

from boothplan.llm.batches import (
    sizes_to_offsets,
    positions_in_runs,
    slice_by_size,
    expand_ranges,
)
from boothplan.llm.inverted_index import ROW_BITS, ROW_MASK

# Break impact ties by Fibonacci hashing: multiply the row by this odd number, 2^16 over the golden ratio. With
# thousands of duplicates, the pivot then falls near the middle of an interval instead of always at one end.
_SHUFFLE_MULTIPLIER = 40_503
_UNSHUFFLE_MULTIPLIER = pow(_SHUFFLE_MULTIPLIER, -1, 1 << ROW_BITS)
_MAX_RANKED_IMPACT = (1 << 62 - ROW_BITS) - 1
_LOOKUP_BATCH_SIZE = 1 << 15


class RangeMaxTable:
    """Sparse table for range maximum queries over concatenated lists, which must be ordered longest first."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        levels = [values]
        offsets = sizes_to_offsets(sizes)
        span = 1
        while end := offsets[np.count_nonzero(sizes >= 2 * span)]:
            levels.append(
                np.maximum(
                    levels[-1][: end - 2 * span + 1], levels[-1][span : end - span + 1]
                )
            )
            span *= 2
        self._table = np.concatenate(levels)
        self._level_starts = sizes_to_offsets(np.array(list(map(len, levels))))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range. Ranges must be non-empty and lie within a single list."""
        levels = np.frexp(ends - starts)[1] - 1
        level_starts = self._level_starts[levels]
        return np.maximum(
            self._table[level_starts + starts],
            self._table[level_starts + ends - (1 << levels)],
        )


class WeightedQueries(NamedTuple):
    """A batch of queries: the term count of each, and flat arrays of each term's posting list index and weight."""

    sizes: np.ndarray
    lists: np.ndarray
    weights: np.ndarray


class Hits(NamedTuple):
    """Scored rows for a batch of queries."""

    queries: np.ndarray
    scores: np.ndarray
    rows: np.ndarray

    @classmethod
    def none(cls) -> "Hits":
        return cls(*np.zeros((3, 0), np.int64))

    def best_with(self, other: "Hits", k: int) -> "Hits":
        """Merge with ``other`` and return the top ``k`` hits per query in rank order. Ties go to the lower row."""
        queries, scores, rows = merged = np.hstack([self, other])
        order = np.lexsort((rows, -scores, queries))
        return Hits(*merged[:, order[positions_in_runs(queries[order]) < k]])

    def last_of(self, k: int) -> "Hits":
        """Return the ``k``-th hit of each query that has one. Expects the output of :meth:`best_with`."""
        return Hits(
            *np.compress(positions_in_runs(self.queries) == k - 1, self, axis=1)
        )


class _Intervals(NamedTuple):
    """Unvisited row intervals ``[start, end)``, each with its query, score upper bound and pivot row."""

    queries: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    pivots: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "_Intervals":
        return _Intervals(*(field[selector] for field in self))


class ImpactPostingLists:
    """Posting lists of the given ``sizes``, longest first, with ascending ``rows`` and integer ``impacts``.

    A row's score is the sum of weight times impact over a query's terms. ``rows_scored`` counts the rows evaluated.
    """

    def __init__(
        self, sizes: np.ndarray, rows: np.ndarray, impacts: np.ndarray, row_count: int
    ):
        self._keys = (np.arange(len(sizes)) << ROW_BITS).repeat(sizes) | rows
        self._impacts = impacts
        self._row_count = row_count
        self._maxima = RangeMaxTable(
            impacts << ROW_BITS
            | rows.astype(np.int64) * _SHUFFLE_MULTIPLIER & ROW_MASK,
            sizes,
        )
        self.rows_scored = 0

    def _cursors(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the index of each list's first posting at or after the given row."""
        return np.searchsorted(self._keys, (list_ids << ROW_BITS) + rows)

    def _survey(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        weights: np.ndarray,
        term_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each interval's upper bound and pivot from its terms' posting ranges, grouped by ``term_offsets``."""
        maxima = np.zeros(len(starts), np.int64)
        non_empty = np.flatnonzero(starts < ends)
        maxima[non_empty] = self._maxima.of(starts[non_empty], ends[non_empty])
        term_bounds = weights * (maxima >> ROW_BITS)
        pivot_keys = np.maximum.reduceat(
            np.minimum(term_bounds, _MAX_RANKED_IMPACT) << ROW_BITS | maxima & ROW_MASK,
            term_offsets,
        )
        return (
            np.add.reduceat(term_bounds, term_offsets),
            (pivot_keys & ROW_MASK) * _UNSHUFFLE_MULTIPLIER & ROW_MASK,
        )

    def _whole_shard(self, queries: WeightedQueries) -> _Intervals:
        query_ids = np.flatnonzero(queries.sizes)
        starts, ends = (
            self._cursors(queries.lists, row) for row in (0, self._row_count)
        )
        bounds_and_pivots = self._survey(
            starts, ends, queries.weights, sizes_to_offsets(queries.sizes)[query_ids]
        )
        return _Intervals(
            query_ids,
            np.zeros_like(query_ids),
            np.full_like(query_ids, self._row_count),
            *bounds_and_pivots,
        )

    def _split(
        self, intervals: _Intervals, queries: WeightedQueries
    ) -> tuple[Hits, _Intervals, _Intervals]:
        """Split each interval at its pivot, returning the scored pivots and the left and right subintervals."""
        query_ids, starts, ends, _, pivots = intervals
        sizes = queries.sizes[query_ids]
        terms = expand_ranges(sizes_to_offsets(queries.sizes)[query_ids], sizes)
        term_offsets = sizes_to_offsets(sizes)[:-1]
        list_ids = queries.lists[terms]
        weights = queries.weights[terms]
        start_pos, pivot_pos, end_pos = (
            self._cursors(list_ids, rows.repeat(sizes))
            for rows in (starts, pivots, ends)
        )
        posting_rows = self._keys.take(pivot_pos, mode="clip") & ROW_MASK
        has_term = (pivot_pos < end_pos) & (posting_rows == pivots.repeat(sizes))
        self.rows_scored += len(pivots)
        return (
            Hits(
                query_ids,
                np.add.reduceat(
                    weights * self._impacts.take(pivot_pos, mode="clip") * has_term,
                    term_offsets,
                ),
                pivots,
            ),
            _Intervals(
                query_ids,
                starts,
                pivots,
                *self._survey(start_pos, pivot_pos, weights, term_offsets),
            ),
            _Intervals(
                query_ids,
                pivots + 1,
                ends,
                *self._survey(pivot_pos + has_term, end_pos, weights, term_offsets),
            ),
        )

    def best(self, queries: WeightedQueries, k: int, min_scores: np.ndarray) -> Hits:
        """Return each query's top ``k`` rows that reach its minimum score. ``min_scores`` must be positive."""
        threshold_scores = min_scores.copy()
        threshold_rows = np.full(len(min_scores), self._row_count)

        def beats_threshold(
            query_ids: np.ndarray, scores: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            return (
                scores + (rows < threshold_rows[query_ids])
                > threshold_scores[query_ids]
            )

        top_hits = Hits.none()
        frontier = self._whole_shard(queries)
        while len(
            (
                frontier := frontier.take(
                    beats_threshold(frontier.queries, frontier.bounds, frontier.starts)
                )
            ).queries
        ):
            frontier = frontier.take(
                np.lexsort((frontier.starts, -frontier.bounds, frontier.queries))
            )
            in_top_half = (
                2 * positions_in_runs(frontier.queries)
                < np.bincount(frontier.queries)[frontier.queries]
            )
            to_split = frontier.take(in_top_half)
            chunks = slice_by_size(queries.sizes[to_split.queries], _LOOKUP_BATCH_SIZE)
            scored, left, right = zip(
                *(self._split(to_split.take(chunk), queries) for chunk in chunks)
            )
            frontier = _Intervals(
                *np.hstack([frontier.take(~in_top_half), *left, *right])
            )
            scored = np.hstack(scored)
            top_hits = top_hits.best_with(Hits(*scored[:, beats_threshold(*scored)]), k)
            kth_hits = top_hits.last_of(k)
            threshold_scores[kth_hits.queries], threshold_rows[kth_hits.queries] = (
                kth_hits.scores,
                kth_hits.rows,
            )
        return top_hits
