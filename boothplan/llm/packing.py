"""Sequence packing that groups related documents using lexical retrieval.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization" (2023).

1. One pass tokenizes the documents and builds index shards in the tasks that read them. Spark aggregates the shards'
   term counts, so that BM25 weights every term by its exact frequency in the whole corpus.
2. Unpacked documents are tracked in a pool table. Each in turn seeds a new window, and its top-ranked unpacked
   neighbours in the whole corpus fill the rest. A neighbour that overflows is split: as much of it as fills whole
   windows is packed immediately, and its tail stays in the pool.
3. Each search over the shards handles a bounded block of seeds, whose windows are then filled by a single task. A seed
   whose hits were all consumed by earlier seeds is deferred to the next block, so the limits never make it miss a
   better neighbour.
4. The stored token ids are split into pieces within their shards.

Every seed is scored against every unpacked document, so the cost is quadratic in the corpus size.
"""

import logging
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from boothplan.llm.batches import sizes_to_offsets, expand_ranges, array_from_buffer
from boothplan.llm.bm25 import count_terms
from boothplan.llm.byte_bpe import BatchEncoder
from boothplan.llm.inverted_index import (
    POSTINGS_SCHEMA,
    SHARD_BYTES,
    iter_shards,
    unpack_uints,
    pack_uints,
    rebatch_into_shards,
    write_shards,
)
from boothplan.llm.pool import Pool, join_rows_to_shards, get_joined_columns
from boothplan.llm.retrieval import (
    CorpusIndex,
    Rankings,
    SeedBlock,
    decode_document_numbers,
)
from boothplan.llm.texts import text_or_empty
from boothplan.operators.ranking import with_row_number
from boothplan.operators.small import create_small_dataframe
from boothplan.scratch import new_scratch_path
from boothplan.session import (
    add_package_to_worker_path,
    release_driver_memory,
    shuffles_released,
)

log = logging.getLogger(__name__)

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
MAX_SEEDS_PER_BLOCK = 1 << 13
MAX_HITS_PER_BLOCK = 1 << 21

_SHARD_SCHEMA = f"""doc_ids array<long>, text_hashes array<long>, token_counts array<long>, term_counts array<long>,
    term_uses long, token_ids binary, terms array<long>, {POSTINGS_SCHEMA}"""
# A run is a contiguous range of a document's tokens. Its position is its offset in the concatenation of all sequences.
_RUN_SCHEMA = (
    "shard long, row int, length long, position long, is_seed boolean, is_last boolean"
)


def _build_term_count_shards(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, shard_bytes: int
) -> DataFrame:
    """Tokenize the documents and write their token ids and term counts, one row per shard."""
    encoder = docs.sparkSession.sparkContext.broadcast(
        BatchEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def build_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, (terms, postings) = encoder.value.encode(batch["text"]), count_terms(
            batch["text"]
        )
        eos = np.array([end_id], np.min_scalar_type(end_id))
        columns = {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "text_hashes": [batch["text_hash"].to_numpy()],
            "token_counts": [np.array(list(map(len, token_ids))) + 1],
            "term_counts": [np.bincount(postings.rows, minlength=len(batch))],
            "term_uses": [postings.counts.sum()],
            "token_ids": [
                pack_uints(
                    np.concatenate(
                        [part for doc_tokens in token_ids for part in (doc_tokens, eos)]
                    )
                )
            ],
            "terms": [terms],
        }
        return pa.record_batch(columns | postings.columns())

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    hashed_df = texts_df.withColumn("text_hash", xxhash64("text"))
    shards = hashed_df.mapInArrow(
        lambda batches: map(build_shard, rebatch_into_shards(batches, shard_bytes)),
        _SHARD_SCHEMA,
    )
    stored_shards = write_shards(
        shards.withColumn("shard", monotonically_increasing_id()), "packing-shards"
    )
    encoder.destroy()
    return stored_shards


def _assign_document_numbers(shards: DataFrame) -> DataFrame:
    """Number all documents from 0, ordered by id with nulls last."""
    zipped = arrays_zip("doc_ids", "text_hashes", "token_counts", "term_counts")
    exploded_df = shards.select(
        "shard", posexplode(zipped).alias("row", "document")
    ).select("shard", "row", "document.*")
    numbered_df = with_row_number(
        exploded_df,
        [],
        [asc_nulls_last("doc_ids"), "text_hashes", "shard", "row"],
        "place",
    )
    return numbered_df.selectExpr(
        "place - 1 AS number",
        "shard",
        "row",
        "token_counts rest",
        "term_counts term_count",
    )


def fill_windows(
    seeds: np.ndarray,
    rankings: np.ndarray,
    remaining: np.ndarray,
    window: int,
    is_exhaustive: bool,
) -> Iterator[tuple[int, int, int, bool]]:
    """Fill each seed's window in turn, yielding runs as (document, tokens remaining before the run, length, is_seed).

    Documents are indices into ``remaining``, their unpacked token counts, which is updated in place. A seed whose
    ranking cannot fill its window is skipped, unless the rankings are exhaustive and no other candidates exist.
    """
    for seed, ranking in zip(seeds.tolist(), rankings):
        if not (seed_tokens := int(remaining[seed])):
            continue
        capacity = -seed_tokens % window
        candidates = ranking[(remaining[ranking] > 0) & (ranking != seed)]
        num_needed = (
            int(np.searchsorted(remaining[candidates].cumsum(), capacity)) + 1
            if capacity
            else 0
        )
        if num_needed > len(candidates) and not is_exhaustive:
            continue
        remaining[seed] = 0
        yield seed, seed_tokens, seed_tokens, True
        for neighbour in candidates[:num_needed].tolist():
            neighbour_tokens = int(remaining[neighbour])
            remaining[neighbour] = tail = max(neighbour_tokens - capacity, 0) % window
            capacity -= neighbour_tokens
            yield neighbour, neighbour_tokens, neighbour_tokens - tail, False


def _build_block_runs(
    block: SeedBlock,
    search_results: Rankings,
    window: int,
    is_exhaustive: bool,
    start: int,
) -> pa.RecordBatch:
    documents = np.concatenate([block.seeds, search_results.documents])
    doc_numbers, first_indices = np.unique(documents["number"], return_index=True)
    documents, ranked_numbers = documents[first_indices], decode_document_numbers(
        np.sort(search_results.hits)[:, ::-1], block.seeds
    )
    seeds, rankings = (
        np.searchsorted(doc_numbers, numbers)
        for numbers in (block.seeds["number"], ranked_numbers)
    )
    runs = fill_windows(
        seeds, rankings, documents["rest"].astype(np.int64), window, is_exhaustive
    )
    doc_indices, remaining, lengths, is_seed = np.fromiter(
        runs, np.dtype((np.int64, 4))
    ).T
    locations = {name: documents[name][doc_indices] for name in ("shard", "row")}
    flags = {"is_seed": is_seed > 0, "is_last": lengths == remaining}
    return pa.record_batch(
        locations
        | {"length": lengths, "position": start + sizes_to_offsets(lengths)[:-1]}
        | flags
    )


def _compute_layout(
    index: CorpusIndex, pool: Pool, window: int, block_seeds: int, block_hits: int
) -> DataFrame:
    """Compute the runs of all documents. If seeds were deferred, the next block has fewer seeds and deeper rankings."""
    spark = pool.table.sparkSession
    runs_path, position, seed_limit, block_id = (
        new_scratch_path(spark, "packing-runs"),
        0,
        block_seeds,
        0,
    )
    while pool.size:
        release_driver_memory(spark)
        seeds = index.first_seeds(pool, seed_limit)
        broadcast_block, seed_count = spark.sparkContext.broadcast(seeds), seeds.size
        depth = min(max(block_hits, window, seed_count) // seed_count, pool.size)
        is_exhaustive = depth == pool.size

        def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search_results = Rankings.merged(batches, broadcast_block.value.seeds)
            yield _build_block_runs(
                broadcast_block.value, search_results, window, is_exhaustive, position
            )

        block_id += 1
        index.search(broadcast_block, pool, depth).mapInArrow(
            pack_block, _RUN_SCHEMA
        ).write.parquet(f"{runs_path}/block={block_id}")
        broadcast_block.destroy()
        runs_df = spark.read.schema(_RUN_SCHEMA).parquet(
            f"{runs_path}/block={block_id}"
        )
        totals_df = runs_df.selectExpr(
            "count(*)",
            "count_if(is_seed)",
            "count_if(is_last)",
            "zeroifnull(sum(length))",
        )
        run_count, packed_seeds, completed_docs, token_count = totals_df.first()
        pool, position = (
            pool.without(runs_df, run_count, completed_docs),
            position + token_count,
        )
        seed_limit = min(
            max(packed_seeds * 3 // 2, packed_seeds + 1, seed_count // 4), block_seeds
        )
        log.info(
            "%d of %d seeds opened a window; %d documents are unused",
            packed_seeds,
            seed_count,
            pool.size,
        )
    return spark.read.schema(_RUN_SCHEMA).parquet(runs_path)


def _split_at_window_boundaries(
    shard: dict[str, pa.Scalar], window: int
) -> pa.RecordBatch:
    """Split a shard's runs at window boundaries. Sorted by row and position, they cover its token ids without gaps."""
    run_columns = np.array(get_joined_columns(shard))
    lengths, positions, rows = run_columns[:, np.lexsort(run_columns)]
    piece_counts = (positions + lengths - 1) // window - positions // window + 1
    run_indices = np.arange(len(rows)).repeat(piece_counts)
    sequence_ids = expand_ranges(positions // window, piece_counts)
    piece_starts = np.maximum(sequence_ids * window, positions[run_indices])
    piece_lengths = (
        np.minimum((sequence_ids + 1) * window, (positions + lengths)[run_indices])
        - piece_starts
    )
    token_counts = shard["token_counts"].values.to_numpy()
    doc_rows = rows[run_indices]
    token_ids = unpack_uints(shard["token_ids"], lengths.sum()).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": shard["doc_ids"].values.take(doc_rows),
            "start": sizes_to_offsets(piece_lengths)[:-1]
            - sizes_to_offsets(token_counts)[doc_rows],
            "length": piece_lengths,
            "doc_tokens": token_counts[doc_rows],
            "sequence_id": sequence_ids,
            "offset": piece_starts % window,
            "token_ids": array_from_buffer(
                token_ids, 4 * sizes_to_offsets(piece_lengths), pa.binary()
            ),
        }
    )


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str | Path,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
    block_seeds: int = MAX_SEEDS_PER_BLOCK,
    block_hits: int = MAX_HITS_PER_BLOCK,
) -> DataFrame:
    """Pack every document's token ids, followed by ``end_id``, into sequences of ``window`` tokens.

    Returns one row per document piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, a zero-based ``sequence_id``, ``offset`` within the sequence, and ``token_ids`` as little-endian 32-bit
    integers. Only the last sequence can be partial. ``shard_bytes`` bounds task memory and does not affect the result.
    Each search takes at most ``block_seeds`` seeds and returns at most ``block_hits`` hits; these limits can defer a
    seed but do not restrict which documents it can retrieve.

    A null or empty text becomes ``end_id`` alone, and a long text spans multiple sequences. Seeds are processed in id
    order, nulls last. Ties go to a document near the seed in that order, which is also the fallback for a seed with no
    neighbours. Duplicate rows are each packed and rank as each other's nearest neighbours, so deduplicate first. Empty
    input returns no pieces, and other columns are ignored. The result does not depend on the input partitioning.
    """
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    with shuffles_released(spark):
        shards = _build_term_count_shards(docs, tokenizer_path, end_id, shard_bytes)
        doc_count, total_terms = shards.selectExpr(
            "sum(size(doc_ids))", "sum(term_uses)"
        ).first()
        if not doc_count:
            return create_small_dataframe(spark, [], PIECE_SCHEMA)
        index = CorpusIndex(shards, doc_count, max(total_terms, 1) / doc_count)
        runs_df = _compute_layout(
            index,
            Pool.of(_assign_document_numbers(shards), doc_count),
            window,
            block_seeds,
            block_hits,
        )
    tokens_df = shards.select("shard", "doc_ids", "token_counts", "token_ids")
    joined_df = join_rows_to_shards(
        tokens_df, runs_df, ["length", "position", "row"], runs_df.count()
    )
    return joined_df.mapInArrow(
        lambda batches: (
            _split_at_window_boundaries(shard, window) for shard in iter_shards(batches)
        ),
        PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
