"""Exact top-k Okapi BM25 search with integer scores.

1. Documents are indexed within their input partitions, in shards of a few megabytes.
2. The shards' term lists are aggregated into corpus-wide document frequencies for the query terms.
3. Queries are broadcast to all shards, one size-bounded block at a time. Each shard is searched with
   ``interval_search``, and only each task's top hits are shuffled.

Given N documents with at least one term, L terms in total and a document length of n, a term with document frequency
df has weight ``floor(1000 ln((2N + 2) / (2df + 1)))``. Its impact at term frequency tf is
``10^9 tf div (1000 tf + 8m)``, with ``m = 25 + 75nN div L``. This is BM25 with k1 = 0.8 and b = 0.75, but integer
arithmetic makes scores independent of summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    row_number,
    struct,
)

from boothplan.llm.batches import (
    TextBytes,
    sizes_to_offsets,
    slice_by_size,
    expand_ranges,
    find_true_runs,
    array_from_buffer,
)
from boothplan.llm.interval_search import Hits, ImpactPostingLists, WeightedQueries
from boothplan.llm.inverted_index import (
    POSTINGS_SCHEMA,
    SHARD_BYTES,
    Postings,
    iter_shards,
    rebatch_into_shards,
    write_shards,
)
from boothplan.llm.texts import lower_ascii, text_or_empty
from boothplan.operators.joins import hint_shuffle_hash
from boothplan.operators.small import broadcast_if_small, create_small_dataframe
from boothplan.scratch import materialize, new_scratch_path
from boothplan.session import add_package_to_worker_path

# A term is a run of ASCII letters, digits or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
K1_TENTHS = 8
B_PERCENT = 75
BLOCK_BYTES = 4 << 20
SHARD_SCHEMA = (
    f"doc_ids array<long>, lengths array<long>, terms array<string>, {POSTINGS_SCHEMA}"
)

_HIT_SCHEMA = "query long, doc_id long, score long"
# Number of (query, row) pairs searched per batch, which bounds how many intervals are open at once.
_PAIR_BATCH_SIZE = 1 << 21
_TERM_OVERHEAD_BYTES = 16


def _index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one shard's inverted index. Rows are sorted by ``doc_id`` so that ties can be broken by row order."""
    docs = docs.sort_by("doc_id")
    text = TextBytes(pc.ascii_lower(docs["text"]))
    term_mask = text.not_ascii_signs()
    starts, ends = find_true_runs(term_mask)
    terms = array_from_buffer(
        text.data[term_mask], sizes_to_offsets(ends - starts), pa.string()
    ).dictionary_encode()
    columns = {
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "lengths": [text.per_text(starts)],
        "terms": pa.ListArray.from_arrays([0, len(terms.dictionary)], terms.dictionary),
    }
    return pa.record_batch(
        columns | Postings.of(terms.indices.to_numpy(), text.text_of(starts)).columns()
    )


class _Block(NamedTuple):
    """A block of queries: ids (``numbers``), term counts (``sizes``), and flattened ``terms`` and ``weights``."""

    numbers: np.ndarray
    sizes: np.ndarray
    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def of(cls, queries: list[Row]) -> "_Block":
        terms, weights = zip(*(term for query in queries for term in query.terms))
        query_ids, sizes = np.array(
            [(query.query, len(query.terms)) for query in queries]
        ).T
        return cls(
            query_ids, sizes, pa.array(terms).dictionary_encode(), np.array(weights)
        )


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[_Block]:
    """Yield the queries in blocks of at most ``block_bytes``. A query that exceeds the limit gets its own block."""
    buffer, buffer_bytes = [], 0
    for query in queries.toLocalIterator():
        if buffer and buffer_bytes + query.bytes > block_bytes:
            yield _Block.of(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(query)
        buffer_bytes += query.bytes
    if buffer:
        yield _Block.of(buffer)


def compute_length_norms(
    lengths: np.ndarray, doc_count: int, total_terms: int
) -> np.ndarray:
    """Compute the BM25 length normalization m for each document length.

    Uses Python integers because the intermediate product can overflow 64 bits for a long text in a corpus of
    billions of documents.
    """
    return (
        100 - B_PERCENT + B_PERCENT * doc_count * lengths.astype(object) // total_terms
    ).astype(np.int64)


def _search_shard(
    shard: dict[str, pa.Scalar],
    block: _Block,
    thresholds: np.ndarray,
    top_k: int,
    doc_count: int,
    total_terms: int,
) -> Hits:
    postings = Postings.read(shard)
    lengths = shard["lengths"].values.to_numpy()
    norms = K1_TENTHS * compute_length_norms(lengths, doc_count, total_terms)
    term_ids = (
        pc.index_in(block.terms.dictionary, shard["terms"].values)
        .fill_null(-1)
        .take(block.terms.indices)
    )
    term_ids = term_ids.to_numpy()
    list_offsets = sizes_to_offsets(postings.sizes)
    query_indices = np.arange(len(block.sizes)).repeat(block.sizes)

    def search_batch(query_slice: slice) -> Hits:
        term_mask = (
            (term_ids >= 0)
            & (query_indices >= query_slice.start)
            & (query_indices < query_slice.stop)
        )
        unique_term_ids, inverse = np.unique(term_ids[term_mask], return_inverse=True)
        longest_first = np.argsort(-postings.sizes[unique_term_ids])
        sizes = postings.sizes[unique_term_ids[longest_first]]
        posting_indices = expand_ranges(
            list_offsets[unique_term_ids[longest_first]], sizes
        )
        rows = postings.rows[posting_indices]
        tf = postings.counts[posting_indices].astype(np.int64)
        impacts = ImpactPostingLists(
            sizes, rows, 1_000_000_000 * tf // (1000 * tf + norms[rows]), len(lengths)
        )
        term_counts = np.bincount(query_indices[term_mask], minlength=len(thresholds))
        queries = WeightedQueries(
            term_counts, np.argsort(longest_first)[inverse], block.weights[term_mask]
        )
        return impacts.best(queries, top_k, thresholds)

    return Hits(
        *np.hstack(
            list(
                map(
                    search_batch,
                    slice_by_size(
                        np.full(len(thresholds), len(lengths)), _PAIR_BATCH_SIZE
                    ),
                )
            )
        )
    )


@dataclass(frozen=True)
class SearchIndex:
    """A corpus's materialized index ``shards``, its count of ``documents`` with any term, and its total ``terms``."""

    shards: DataFrame
    documents: int
    terms: int

    @classmethod
    def build(
        cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES, path: str | None = None
    ) -> "SearchIndex":
        """Index all terms in ``docs``, writing to a new ``path`` or, by default, the shared checkpoint directory.

        ``shard_bytes`` bounds per-task memory and does not affect results.
        """
        add_package_to_worker_path(docs.sparkSession)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        shards = texts.mapInArrow(
            lambda batches: map(
                _index_shard, rebatch_into_shards(batches, shard_bytes)
            ),
            SHARD_SCHEMA,
        )
        return cls.store(shards, path)

    @classmethod
    def store(cls, shards: DataFrame, path: str | None = None) -> "SearchIndex":
        """Write shards that follow ``SHARD_SCHEMA`` and compute the corpus's document and term counts."""
        shards = write_shards(shards, "search-index", path)
        lengths = shards.select(explode("lengths").alias("n"))
        return cls(
            shards, *lengths.selectExpr("count_if(n > 0)", "zeroifnull(sum(n))").first()
        )

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's ``terms`` that occur in the corpus, weighted by IDF times query term frequency."""
        query_terms = (
            queries.select("query", explode("terms").alias("term"))
            .groupBy("query", "term")
            .count()
        )
        doc_frequencies = (
            self.shards.select(
                inline(arrays_zip("terms", "sizes")).alias("term", "size")
            )
            .join(
                broadcast_if_small(query_terms.select("term").distinct()),
                "term",
                "left_semi",
            )
            .groupBy("term")
            .agg(F.sum("size").alias("holders"))
        )
        weight = floor(
            1000 * ln((2 * self.documents + 2) / (2 * col("holders") + 1))
        ) * col("count")
        return (
            query_terms.join(hint_shuffle_hash(doc_frequencies), "term")
            .groupBy("query")
            .agg(
                collect_list(struct("term", weight.alias("weight"))).alias("terms"),
                F.sum(octet_length("term") + _TERM_OVERHEAD_BYTES).alias("bytes"),
            )
        )

    def _write_hits(self, block: _Block, top_k: int, path: str) -> None:
        broadcast_block = self.shards.sparkSession.sparkContext.broadcast(block)
        doc_count = self.documents
        total_terms = self.terms

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Search a partition's shards, using each query's k-th best score so far to prune later shards."""
            thresholds = np.ones(len(broadcast_block.value.numbers), np.int64)
            top_hits = Hits.none()
            for shard in iter_shards(batches):
                hits = _search_shard(
                    shard,
                    broadcast_block.value,
                    thresholds,
                    top_k,
                    doc_count,
                    total_terms,
                )
                top_hits = top_hits.best_with(hits, top_k)
                kth_hits = top_hits.last_of(top_k)
                thresholds[kth_hits.queries] = kth_hits.scores
                query_ids = broadcast_block.value.numbers[hits.queries]
                doc_ids = shard["doc_ids"].values.take(hits.rows)
                yield pa.record_batch(
                    {"query": query_ids, "doc_id": doc_ids, "score": hits.scores}
                )

        self.shards.mapInArrow(search_partition, _HIT_SCHEMA).write.parquet(
            path, mode="append"
        )
        broadcast_block.destroy()

    def search(
        self, queries: DataFrame, top_k: int = 10, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Return the ``top_k`` documents (``rank``, ``doc_id``, ``score``) for each query (``item_id``, ``text``).

        A repeated query term counts once per occurrence. Only positive scores are returned, so a null or empty text
        on either side matches nothing. Ties are broken by ascending ``doc_id``, nulls last. Texts are never truncated.
        A duplicate document is ranked once per row, and a duplicate or null ``item_id`` gets one ranking per row. The
        result is empty if either table is empty, and other columns of both are ignored.
        """
        spark = queries.sparkSession
        terms = regexp_extract_all(
            lower_ascii(text_or_empty()), lit(TERM_PATTERN), 0
        ).alias("terms")
        query_id = monotonically_increasing_id().alias("query")
        keyed_queries = materialize(
            queries.select(query_id, "item_id", terms), "queries"
        )
        path = new_scratch_path(spark, "search-hits")
        create_small_dataframe(spark, [], _HIT_SCHEMA).write.parquet(path)
        for block in _iter_query_blocks(self._weighted(keyed_queries), block_bytes):
            self._write_hits(block, top_k, path)
        rank_window = Window.partitionBy("query").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked = (
            spark.read.schema(_HIT_SCHEMA)
            .parquet(path)
            .withColumn("rank", row_number().over(rank_window))
        )
        top_hits = ranked.filter(col("rank") <= top_k).join(
            hint_shuffle_hash(keyed_queries.drop("terms")), "query"
        )
        return top_hits.select("item_id", "rank", "doc_id", "score")
