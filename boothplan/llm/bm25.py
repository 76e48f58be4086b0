"""Okapi BM25 scoring of whole-document queries against corpus shards, using corpus-wide statistics.

Terms are lowercased alphanumeric runs, identified by a 64-bit hash. Their weights are quantized to multiples of
1 / ``WEIGHT_SCALE``, so scores do not depend on the summation order of a matrix multiplication.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boothplan.llm.batches import (
    TextBytes,
    sizes_to_offsets,
    chunk_texts,
    slice_by_size,
    expand_ranges,
    run_offsets,
    find_true_runs,
)
from boothplan.llm.inverted_index import ROW_BITS, ROW_MASK, Postings

K1 = 1.2
B = 0.75
WEIGHT_SCALE = 1024
_SCORES_AT_ONCE = 1 << 20
# float32 represents every integer up to this value exactly.
_MAX_EXACT_FLOAT32 = 1 << 24
# The most frequent terms in a query batch can be cheaper to score by matrix multiplication than posting by posting.
_DENSE_TERMS = 512
# Accumulating one posting costs about as much as this many multiply-adds in the matrix multiplication.
_PRODUCTS_PER_POSTING = 100
# Postings of all other terms are fetched in blocks of this size. Padding entries have zero weight.
_BLOCK_SIZE = 8


def _factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    encoded = pa.array(hashes).dictionary_encode()
    order = np.argsort(encoded.dictionary.to_numpy())
    return (
        encoded.dictionary.to_numpy()[order],
        np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()],
    )


def count_terms(texts: pa.Array) -> tuple[np.ndarray, Postings]:
    """Return the sorted distinct term hashes of ``texts`` and their postings."""

    def tokenize_chunk(rows: slice) -> tuple[np.ndarray, np.ndarray]:
        text = TextBytes(pc.ascii_lower(texts[rows]))
        starts, ends = find_true_runs(text.alphanumeric())
        return text.hashes(starts, ends).view(np.int64), rows.start + text.text_of(
            starts
        )

    hashes, rows = np.hstack(list(map(tokenize_chunk, chunk_texts(texts))))
    terms, term_indices = _factorize(hashes)
    return terms, Postings.of(term_indices, rows)


@dataclass(frozen=True)
class Queries:
    """A batch of queries over the sorted vocabulary ``terms``.

    ``sizes`` holds each query's term count, and ``asked`` holds the queries' concatenated indices into ``terms``.
    """

    terms: np.ndarray
    sizes: np.ndarray
    asked: np.ndarray

    @classmethod
    def of(cls, distinct_terms: pa.ChunkedArray | pa.Array) -> "Queries":
        """Build a batch from one sorted list of distinct terms per query."""
        terms, term_indices = _factorize(pc.list_flatten(distinct_terms).to_numpy())
        return cls(terms, pc.list_value_length(distinct_terms).to_numpy(), term_indices)

    @cached_property
    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """The indices of the most frequent query terms, and a boolean query-by-term matrix over those terms."""
        top_terms = np.argsort(-np.bincount(self.asked), kind="stable")[:_DENSE_TERMS]
        columns = np.full(len(self.terms), len(top_terms))
        columns[top_terms] = np.arange(len(top_terms))
        has_term = np.zeros((len(self.sizes), len(top_terms) + 1), bool)
        has_term[np.arange(len(self.sizes)).repeat(self.sizes), columns[self.asked]] = (
            True
        )
        return top_terms, has_term[:, :-1]

    def alike_together(self) -> tuple[np.ndarray, "Queries"]:
        """Return a permutation that tends to group queries sharing frequent terms, and the reordered queries."""
        dense_terms, has_term = self.dense
        order = np.lexsort(
            (
                has_term.sum(axis=1),
                has_term.argmax(axis=1) if len(dense_terms) else self.sizes,
            )
        )
        sizes = self.sizes[order]
        return order, Queries(
            self.terms,
            sizes,
            self.asked[expand_ranges(sizes_to_offsets(self.sizes)[order], sizes)],
        )


def _add_postings(
    scores: np.ndarray, blocks: np.ndarray, block_ranges: np.ndarray, sizes: np.ndarray
) -> None:
    """Accumulate ``sizes[i]`` block ranges into row ``i`` of ``scores``, one row at a time for CPU cache locality."""
    first_blocks, block_counts = block_ranges.T
    offsets = sizes_to_offsets(block_counts)
    shifts = first_blocks - offsets[:-1]
    for query_scores, (start, end) in zip(
        scores, pairwise(sizes_to_offsets(sizes).tolist())
    ):
        block_indices = shifts[start:end].repeat(block_counts[start:end]) + np.arange(
            offsets[start], offsets[end]
        )
        postings = blocks.take(block_indices, axis=0).ravel()
        np.add.at(
            query_scores,
            (postings & ROW_MASK).astype(np.intp),
            (postings >> ROW_BITS).astype(query_scores.dtype),
        )


class WeightedLists(NamedTuple):
    """Weighted posting lists of a shard: the sorted terms, their list lengths, and each posting's row and weight."""

    terms: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        postings: Postings,
        holders: np.ndarray,
        documents: int,
        mean_length: float,
    ) -> "WeightedLists":
        """Compute Robertson-Sparck Jones weights, where ``holders`` is each term's corpus-wide document frequency.

        Terms in at least half of the documents carry no weight, and terms in a single document cannot match another
        document. Neither gets a posting list.
        """
        keep_term = (holders > 1) & (2 * holders < documents)
        idf = np.log(
            (documents - holders[keep_term] + 0.5) / (holders[keep_term] + 0.5)
        )
        length_norms = K1 * (
            1 - B + B * np.bincount(postings.rows, postings.counts) / mean_length
        )
        sizes = postings.sizes[keep_term]
        keep_posting = keep_term.repeat(postings.sizes)
        rows = postings.rows[keep_posting]
        term_freqs = postings.counts[keep_posting]
        weights = (
            (WEIGHT_SCALE * (K1 + 1) * idf).repeat(sizes)
            * term_freqs
            / (term_freqs + length_norms[rows])
        )
        return cls(terms[keep_term], sizes, rows, np.rint(weights).astype(np.int32))

    @classmethod
    def joined(
        cls, shards: Sequence["WeightedLists"], row_counts: np.ndarray
    ) -> "WeightedLists":
        """Merge the posting lists of several shards, offsetting each shard's rows by the preceding row counts."""
        terms, sizes, rows, weights = map(np.concatenate, zip(*shards))
        rows = rows + sizes_to_offsets(row_counts)[:-1].astype(np.int32).repeat(
            [len(shard.rows) for shard in shards]
        )
        order = np.argsort(terms, kind="stable")
        posting_indices = expand_ranges(sizes_to_offsets(sizes)[order], sizes[order])
        term_offsets = run_offsets(terms[order])
        merged_sizes = np.diff(sizes_to_offsets(sizes[order])[term_offsets])
        return cls(
            terms[order[term_offsets[:-1]]],
            merged_sizes,
            rows[posting_indices],
            weights[posting_indices],
        )

    def _postings_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the postings that belong to ``rows``, and the position of each one's row in ``rows``."""
        position_by_row = np.full(
            max(rows.max(), self.rows.max(initial=0)) + np.int64(1), -1, np.int32
        )
        position_by_row[rows] = np.arange(len(rows))
        row_positions = position_by_row.take(self.rows)
        posting_indices = np.flatnonzero(row_positions >= 0)
        return posting_indices, row_positions[posting_indices]

    def among(self, rows: np.ndarray) -> "WeightedLists":
        """Filter the posting lists to ``rows``, renumbering the rows in the given order."""
        posting_indices, new_rows = self._postings_of(rows)
        sizes = np.diff(np.searchsorted(posting_indices, sizes_to_offsets(self.sizes)))
        return WeightedLists(
            self.terms[sizes > 0],
            sizes[sizes > 0],
            new_rows,
            self.weights[posting_indices],
        )

    def terms_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted terms of each given row, concatenated, and the number of terms per row."""
        posting_indices, row_positions = self._postings_of(rows)
        terms = self.terms[
            np.searchsorted(sizes_to_offsets(self.sizes), posting_indices, "right") - 1
        ]
        return terms[np.argsort(row_positions, kind="stable")], np.bincount(
            row_positions, minlength=len(rows)
        )

    def _in_blocks(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack the given posting lists into blocks, and return the blocks with each list's first block and block count.

        A packed posting stores its weight in the high bits and its row in the low bits.
        """
        block_offsets = sizes_to_offsets(-(-sizes // _BLOCK_SIZE))
        blocks = np.zeros((block_offsets[-1], _BLOCK_SIZE), np.uint32)
        postings = (
            self.weights.astype(np.uint32) << ROW_BITS | self.rows.astype(np.uint32)
        )[expand_ranges(starts, sizes)]
        blocks.ravel()[
            expand_ranges(block_offsets[:-1] * _BLOCK_SIZE, sizes)
        ] = postings
        return blocks, np.column_stack(
            [block_offsets[:-1], np.diff(block_offsets)]
        ).astype(np.int32)

    def scores(
        self, queries: Queries, row_count: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Score every row against every query, yielding each slice of the queries with its score matrix.

        Row indices must fit in ``ROW_BITS``. Each slice uses matrix multiplication for the terms where it is cheaper.
        """
        query_term_indices = np.searchsorted(queries.terms, self.terms)
        matched = np.flatnonzero(
            np.append(queries.terms, 0)[query_term_indices] == self.terms
        )
        starts, sizes = np.zeros((2, len(queries.terms) + 1), np.int64)
        starts[query_term_indices[matched]], sizes[query_term_indices[matched]] = (
            sizes_to_offsets(self.sizes)[matched],
            self.sizes[matched],
        )
        dtype = (
            np.float32
            if np.bincount(self.rows, self.weights).max(initial=0) <= _MAX_EXACT_FLOAT32
            else np.float64
        )
        blocks, block_ranges = self._in_blocks(starts, sizes)

        dense_terms, has_term = queries.dense
        dense_weights = np.zeros((len(dense_terms), row_count), dtype)
        posting_indices = expand_ranges(starts[dense_terms], sizes[dense_terms])
        dense_weights[
            np.arange(len(dense_terms)).repeat(sizes[dense_terms]),
            self.rows[posting_indices],
        ] = self.weights[posting_indices]

        query_offsets = sizes_to_offsets(queries.sizes)
        dense_block_counts = block_ranges[dense_terms, 1]
        for batch in slice_by_size(
            np.full(len(queries.sizes), row_count), _SCORES_AT_ONCE
        ):
            use_matmul = (
                has_term[batch].mean(axis=0)
                * sizes[dense_terms]
                * _PRODUCTS_PER_POSTING
                > row_count
            )
            scores = (
                has_term[batch][:, use_matmul].astype(dtype) @ dense_weights[use_matmul]
            )
            block_ranges[dense_terms, 1] = np.where(use_matmul, 0, dense_block_counts)
            batch_terms = queries.asked[
                query_offsets[batch.start] : query_offsets[batch.stop]
            ]
            _add_postings(
                scores,
                blocks,
                block_ranges.take(batch_terms, axis=0),
                queries.sizes[batch],
            )
            yield batch, scores
