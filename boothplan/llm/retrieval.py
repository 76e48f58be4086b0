"""Exact BM25 search over all shards of a stored index, using seed documents as queries, one bounded block at a time.

Documents are numbered from 0. A hit is packed into one integer: the score in the high bits, and the XNOR of the
document and seed numbers in the low bits. The largest hit is therefore the best match, and ties go to the document
with the smallest XOR distance to the seed. Breaking ties by smallest number would make all duplicates of a text
retrieve the same few documents.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, spark_partition_id

from boothplan.llm.batches import to_list_array
from boothplan.llm.bm25 import Queries, WeightedLists
from boothplan.llm.inverted_index import (
    POSTINGS_SCHEMA,
    Postings,
    iter_shards,
    unpack_uints,
    pack_uints,
    write_shards,
)
from boothplan.llm.pool import (
    DOCUMENT_DTYPE,
    DOCUMENT_SCHEMA,
    Pool,
    to_record_batch,
    to_document_records,
    join_rows_to_shards,
    get_unused_documents,
)
from boothplan.operators.joins import hint_shuffle_hash

_DOC_NUMBER_BITS = 36
_DOC_NUMBER_MASK = (1 << _DOC_NUMBER_BITS) - 1
# Higher scores are clipped and treated as ties. Only texts that share ten thousand rare terms exceed this cap.
_MAX_SCORE = np.float32((1 << 63 - _DOC_NUMBER_BITS) - 8)
_NO_HIT = -1
_MAX_TERMS_PER_BLOCK = 1 << 22
# Shards are batched up to roughly these sizes, since each search has to look up every term of every seed.
_ROWS_AT_ONCE = 10_000
_POSTINGS_BATCH_SIZE = 2_000_000
_DOCUMENTS_PER_TASK = 1 << 21
_RANKINGS_PER_MERGE = 16
_RANKING_SCHEMA = "hits binary, documents binary"


@dataclass(frozen=True)
class SeedBlock:
    """A block of ``size`` seeds and their terms, compressed by the task that builds it and unpacked by search tasks."""

    size: int
    packed: bytes

    @cached_property
    def _arrays(self) -> dict[str, np.ndarray]:
        return dict(
            np.load(
                io.BytesIO(pa.input_stream(pa.py_buffer(self.packed), "zstd").read())
            )
        )

    @property
    def seeds(self) -> np.ndarray:
        """The seed records, sorted by document number."""
        return self._arrays["seeds"]

    @cached_property
    def queries(self) -> tuple[np.ndarray, Queries]:
        """The order in which the seeds are scored, and their terms in that order."""
        return Queries(
            *(self._arrays[name] for name in ("terms", "sizes", "asked"))
        ).alike_together()


def decode_document_numbers(hits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Decode the document number of each packed hit, given one row of hits per seed."""
    return ~(hits ^ seeds["number"][:, None]) & _DOC_NUMBER_MASK


def _largest(best: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Return the unsorted top k values per row across both arrays, where k is the width of ``best``."""
    combined = np.concatenate([best, hits], axis=-1)
    combined.partition(hits.shape[-1])
    return combined[..., hits.shape[-1] :]


class Rankings(NamedTuple):
    """One row of ``hits`` per seed, and the records of the ``documents`` they reference."""

    hits: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(
        cls, seeds: np.ndarray, hits: np.ndarray, *candidates: np.ndarray
    ) -> "Rankings":
        """Build rankings, keeping only the candidate documents that appear in ``hits``."""
        hit_numbers = np.sort(decode_document_numbers(hits, seeds), axis=None)
        documents = np.concatenate([seeds[:0], *candidates])
        numbers = documents["number"]
        return cls(
            hits,
            documents[
                hit_numbers.take(np.searchsorted(hit_numbers, numbers), mode="clip")
                == numbers
            ],
        )

    @classmethod
    def merged(cls, batches: Iterator[pa.RecordBatch], seeds: np.ndarray) -> "Rankings":
        """Merge serialized rankings from different shards into one top k, holding at most two in memory at a time."""

        def deserialize(row: dict[str, pa.Scalar]) -> Rankings:
            hits = np.frombuffer(row["hits"].as_buffer(), "<i8").reshape(len(seeds), -1)
            return cls(
                hits, np.frombuffer(row["documents"].as_buffer(), DOCUMENT_DTYPE)
            )

        def merge(left: Rankings, right: Rankings) -> Rankings:
            return cls.of(
                seeds, _largest(left.hits, right.hits), left.documents, right.documents
            )

        return reduce(merge, map(deserialize, iter_shards(batches)))

    def as_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "hits": [self.hits.astype("<i8").tobytes()],
                "documents": [self.documents.tobytes()],
            }
        )


def _read_posting_lists(shard: dict[str, pa.Scalar]) -> WeightedLists:
    return WeightedLists(
        np.frombuffer(shard["terms"].as_buffer(), "<i8"), *Postings.read(shard)
    )


def _iter_unused_posting_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, WeightedLists]]:
    """Yield the unused documents of a few shards at a time, with posting lists whose rows index into them."""
    documents, posting_lists = [], []

    def flush() -> tuple[np.ndarray, WeightedLists]:
        merged = np.concatenate(documents), WeightedLists.joined(
            posting_lists, np.array(list(map(len, documents)))
        )
        documents.clear()
        posting_lists.clear()
        return merged

    for shard in iter_shards(batches):
        unused = get_unused_documents(shard).copy()
        if posting_lists and sum(map(len, documents)) + len(unused) > _ROWS_AT_ONCE:
            yield flush()
        documents.append(unused)
        posting_lists.append(_read_posting_lists(shard).among(unused["row"]))
        if (
            sum(len(postings.rows) for postings in posting_lists)
            >= _POSTINGS_BATCH_SIZE
        ):
            yield flush()
    if posting_lists:
        yield flush()


def _score_thresholds(best: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return a lower bound on each seed's k-th best score, where k is the width of ``best``.

    Documents that score below the bound cannot enter the top k.
    """
    thresholds = best.min(axis=1) >> _DOC_NUMBER_BITS
    depth = best.shape[1]
    if thresholds.min() < 0 and (group_size := scores.shape[1] // (2 * depth)):
        group_maxima = (
            scores[:, : 2 * depth * group_size]
            .reshape(len(scores), group_size, -1)
            .max(axis=1)
        )
        thresholds = np.minimum(np.partition(group_maxima, depth)[:, depth], _MAX_SCORE)
    return thresholds.astype(scores.dtype)


def _update_top_k(
    best: np.ndarray,
    scores: np.ndarray,
    seeds: np.ndarray,
    inverted_numbers: np.ndarray,
) -> None:
    """Update each seed's top-k row of ``best`` in place, given the documents' scores and bit-inverted numbers."""
    for top_hits, seed_scores, threshold, seed in zip(
        best, scores, _score_thresholds(best, scores), seeds
    ):
        (rows,) = (seed_scores >= threshold).nonzero()
        hits = (
            np.minimum(seed_scores[rows], _MAX_SCORE).astype(np.int64)
            << _DOC_NUMBER_BITS
            | inverted_numbers[rows] ^ seed
        )
        top_hits[:] = _largest(top_hits, hits)


def _search_shards(
    batches: Iterator[pa.RecordBatch], block: SeedBlock, depth: int
) -> Rankings:
    (order, queries), candidates = block.queries, []
    best = np.full((len(order), depth), _NO_HIT)
    seeds = block.seeds["number"][order]
    for unused, posting_lists in _iter_unused_posting_lists(batches):
        candidates.append(unused)
        inverted_numbers = unused["number"] ^ _DOC_NUMBER_MASK
        for seed_slice, scores in posting_lists.scores(queries, len(unused)):
            _update_top_k(best[seed_slice], scores, seeds[seed_slice], inverted_numbers)
    return Rankings.of(block.seeds, best[np.argsort(order)], *candidates)


def _extract_seed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches):
        seeds = to_document_records(
            pa.RecordBatch.from_struct_array(shard["listed"].values)
        )
        yield to_record_batch(seeds).append_column(
            "terms", to_list_array(*_read_posting_lists(shard).terms_of(seeds["row"]))
        )


def _serialize_seed_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seeds = pa.Table.from_batches(batches).sort_by("number")
    buffer = io.BytesIO()
    np.savez(
        buffer, seeds=to_document_records(seeds), **vars(Queries.of(seeds["terms"]))
    )
    yield pa.record_batch(
        {
            "size": [len(seeds)],
            "packed": [pa.compress(buffer.getvalue(), "zstd", asbytes=True)],
        }
    )


def _document_frequencies(raw_shards: DataFrame) -> DataFrame:
    """Compute the corpus-wide document frequency of every term, packed into one row per shard that has terms."""
    shard_terms = raw_shards.select(
        "shard", inline(arrays_zip("terms", "sizes")).alias("term", "size")
    )
    # A term has at most one row per shard however many documents contain it, which limits skew in this window.
    totals = shard_terms.select(
        "shard", "term", F.sum("size").over(Window.partitionBy("term")).alias("holders")
    )

    def pack_in_term_order(key: tuple[pa.Scalar, ...], terms: pa.Table) -> pa.Table:
        doc_frequencies = terms["holders"].to_numpy()[
            np.argsort(terms["term"].to_numpy())
        ]
        return pa.table(
            {"shard": [key[0].as_py()], "holders": [pack_uints(doc_frequencies)]}
        )

    by_shard = totals.groupBy("shard").applyInArrow(
        pack_in_term_order, "shard long, holders binary"
    )
    return write_shards(by_shard, "holders")


class CorpusIndex:
    """A corpus's materialized index ``shards``, with BM25-weighted postings."""

    def __init__(self, raw_shards: DataFrame, documents: int, mean_length: float):
        """Compute posting weights from exact corpus-wide document frequencies.

        ``raw_shards`` must have ``terms`` in ascending order and the matching ``POSTINGS_SCHEMA`` columns.
        """

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_shards(batches):
                terms = shard["terms"].values.to_numpy()
                doc_frequencies = (
                    unpack_uints(shard["holders"], len(terms)).astype(np.int64)
                    if len(terms)
                    else terms
                )
                terms, *arrays = WeightedLists.of(
                    terms, Postings.read(shard), doc_frequencies, documents, mean_length
                )
                columns = {
                    "shard": [shard["shard"].as_py()],
                    "terms": [terms.astype("<i8").tobytes()],
                }
                yield pa.record_batch(columns | Postings(*arrays).columns())

        postings = raw_shards.select("shard", "terms", *Postings._fields)
        joined = postings.join(
            hint_shuffle_hash(_document_frequencies(raw_shards)), "shard", "left"
        )
        self.shards = write_shards(
            joined.mapInArrow(
                compute_weights, f"shard long, terms binary, {POSTINGS_SCHEMA}"
            ),
            "weights",
        )

    def first_seeds(self, pool: Pool, count: int) -> SeedBlock:
        """Return the ``count`` lowest-numbered unused documents, or fewer if the block's term limit is reached."""
        term_offset = F.sum("term_count").over(Window.orderBy("number")) - col(
            "term_count"
        )
        seed_docs = (
            pool.first(count)
            .withColumn("fits", term_offset < _MAX_TERMS_PER_BLOCK)
            .filter("fits")
            .drop("fits")
        )
        seed_shards = join_rows_to_shards(
            self.shards, seed_docs, DOCUMENT_DTYPE.names, count
        )
        seeds = seed_shards.mapInArrow(
            _extract_seed_terms, f"{DOCUMENT_SCHEMA}, terms array<long>"
        )
        (block,) = (
            seeds.repartition(1)
            .mapInArrow(_serialize_seed_block, "size long, packed binary")
            .collect()
        )
        return SeedBlock(*block)

    def search(self, block: Broadcast, pool: Pool, depth: int) -> DataFrame:
        """Search the pool for each seed's top ``depth`` hits, returning one partition for :meth:`Rankings.merged`."""
        num_tasks = max(
            self.shards.sparkSession.sparkContext.defaultParallelism,
            pool.size // _DOCUMENTS_PER_TASK,
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _search_shards(batches, block.value, depth).as_row()

        def merge_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield Rankings.merged(batches, block.value.seeds).as_row()

        rankings = (
            pool.beside(self.shards)
            .coalesce(num_tasks)
            .mapInArrow(search_partition, _RANKING_SCHEMA)
        )
        while (num_tasks := math.ceil(num_tasks / _RANKINGS_PER_MERGE)) > 1:
            grouped = rankings.withColumn(
                "group", spark_partition_id() % num_tasks
            ).repartitionById(num_tasks, "group")
            rankings = grouped.groupBy("group").applyInArrow(
                merge_group, _RANKING_SCHEMA
            )
        return rankings.repartition(1)
