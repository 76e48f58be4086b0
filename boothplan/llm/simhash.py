"""Near-duplicate clustering with 64-bit SimHash fingerprints and multi-index hashing.

Based on Charikar (2002) and Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). If two
fingerprints differ in at most k bits, one of their m segments differs in at most k // m bits, so probing that Hamming
ball around every segment finds all matches. Texts are read once, and only distinct fingerprints are searched.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from boothplan.functions import ColumnOrName, constant_array
from boothplan.llm.batches import apply_text_udf
from boothplan.llm.texts import row_key, exclude_rows
from boothplan.operators.graphs import connected_components
from boothplan.operators.joins import (
    join_adaptive_salted,
    hint_shuffle_hash,
    materialize_lookup,
)
from boothplan.scratch import materialize
from boothplan.session import add_package_to_worker_path

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms one shingle; one with no words gives 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return apply_text_udf(compute_fingerprints, "long", text)


def _spanning_forest_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to a spanning forest that links each fingerprint to the smallest in its local component."""
    for batch in batches:
        neighbours = batch["near"]
        endpoints = [
            batch["fingerprint"].take(neighbours.value_parent_indices()).to_numpy(),
            neighbours.flatten().to_numpy(),
        ]
        nodes, edges = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "neighbour": nodes[roots][is_non_root]}
        )


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = 2,
    cell_size: int = 256,
) -> DataFrame:
    """Return ``node, neighbour`` edges that preserve the connected components of the distinct fingerprints.

    Fingerprints within ``max_distance`` bits are connected. A bucket with over ``cell_size`` fingerprints is salted
    into cells that separate tasks verify. Verified matches stay in arrays and are reduced to a spanning forest before
    any shuffle, so a dense cluster is never exploded into all its pairs. ``fingerprints`` is scanned three times.
    """
    if segments not in (2, 4, 8):
        raise ValueError("A fingerprint is cut into 2, 4 or 8 segments.")
    add_package_to_worker_path(fingerprints.sparkSession)
    width = 64 // segments
    flip_counts = range(max_distance // segments + 1)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in flip_counts
        for bits in combinations(range(width), count)
    ]
    buckets = (
        shiftrightunsigned("fingerprint", segment * width).bitwiseAND((1 << width) - 1)
        + (segment << width)
        for segment in range(segments)
    )
    entries = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    cell_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / cell_size).alias("cells")
    )
    skewed_buckets = materialize_lookup(
        cell_counts.filter("cells > 1"), "crowded-buckets"
    )
    num_cells = coalesce("cells", lit(1))

    hash_tables = (
        entries.join(skewed_buckets, "bucket", "left")
        .groupBy("bucket", pmod(xxhash64("fingerprint"), num_cells).alias("cell"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Hamming distance is symmetric, so only the larger of two segment values needs to probe the smaller.
    probes = (
        entries.withColumn("flip", explode(constant_array(flip_masks, "long")))
        .filter("(bucket ^ flip) <= bucket")
        .selectExpr("fingerprint", "bucket ^ flip AS bucket")
        .join(skewed_buckets, "bucket", "left")
        .select(
            "fingerprint",
            "bucket",
            explode(sequence(lit(0), num_cells - 1)).alias("cell"),
        )
    )

    def is_within_distance(member: Column) -> Column:
        return bit_count(member.bitwiseXOR(col("fingerprint"))).between(1, max_distance)

    matches = probes.join(hint_shuffle_hash(hash_tables), ["bucket", "cell"]).filter(
        exists("members", is_within_distance)
    )
    verified = matches.select(
        "fingerprint", F.filter("members", is_within_distance).alias("near")
    )
    return verified.mapInArrow(_spanning_forest_edges, "node long, neighbour long")


def _with_cluster_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``row_key`` and ``fingerprint``, with its cluster representative's key as ``first_key``."""
    keyed = docs.select(
        row_key(docs).alias("row_key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprinted = materialize(keyed, "fingerprints")
    nulls_last_key = struct(isnull("row_key.doc_id").alias("unnamed"), "row_key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first")),
        "distinct-fingerprints",
    )

    edges = materialize(
        build_hamming_edges(distinct.select("fingerprint"), max_distance),
        "fingerprint-links",
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "components",
    )
    clustered = distinct.join(hint_shuffle_hash(components), "fingerprint")
    cluster_min_keys = clustered.groupBy("component").agg(
        F.min("first").alias("class_first")
    )
    merged = join_adaptive_salted(
        components, cluster_min_keys, "component", "inner", ["fingerprint"]
    ).drop("component")
    representatives = distinct.join(
        hint_shuffle_hash(merged), "fingerprint", "left"
    ).select(
        "fingerprint", coalesce("class_first", "first")["row_key"].alias("first_key")
    )
    return join_adaptive_salted(
        fingerprinted, representatives, "fingerprint", "inner", ["row_key"]
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the cluster is null. Empty input produces empty output, and other
    columns are ignored.
    """
    clusters = _with_cluster_representative(docs, shingle_words, max_distance)
    return clusters.select(
        "row_key.doc_id", "fingerprint", col("first_key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster, with all its columns.

    Ties on id are broken by text hash, and an arbitrary row is kept among those with the same id and text. All null
    and empty texts fall in one cluster and collapse to a single row. Empty input produces empty output.
    """
    key_counts = (
        _with_cluster_representative(docs, shingle_words, max_distance)
        .groupBy("row_key", "first_key")
        .count()
    )
    duplicates = materialize(
        key_counts.filter("row_key != first_key OR count > 1"), "near-duplicates"
    )
    # Identical rows share a key, so the anti join drops every copy of a duplicated representative. Add one copy back.
    duplicated_representatives = materialize_lookup(
        duplicates.filter("row_key = first_key").select("row_key"), "repeated-rows"
    )
    keyed = docs.select(row_key(docs).alias("row_key"), struct("*").alias("row"))
    restored_rows = keyed.join(
        duplicated_representatives, "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    return exclude_rows(docs, duplicates).union(restored_rows.select("row.*"))
