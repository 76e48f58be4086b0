"""Tests for shard assignment, checked against a global sort."""

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from boothplan.llm import queries
from boothplan.llm.sharding import (
    assign_shards,
    find_splitters,
    shard_documents,
    write_shards,
)
from boothplan.operators.small import create_small_dataframe
from tests.comparison import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS


def collect_in_slot_order(df) -> list:
    rows = sorted(df.collect(), key=lambda row: (row.shard, row.slot))
    next_slot = Counter()
    for row in rows:
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
    return rows


def shard_sizes(rows) -> list[int]:
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(rows[-1].shard + 1)
    ]


def test_sample_is_balanced_across_forty_shards_to_within_one_document(
    spark, sample, sample_texts
):
    sharded_df = queries.balanced_shards(spark, sample)
    assert len(
        re.findall(r"\(\d+\) Exchange", get_physical_plan(sharded_df))
    ) == 1 and "Python" not in get_physical_plan(sharded_df)
    rows = collect_in_slot_order(sharded_df)
    encoded_docs = ((doc_id, text.encode()) for doc_id, text in sample_texts.items())
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_docs
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = shard_sizes(rows)
    assert len(sizes) == 40 and all(
        abs(size - sum(sizes) / 40) <= max(row.size for row in rows) for size in sizes
    )


def test_checksums_are_computed_after_the_shuffle(spark, sample):
    pre_shuffle_plan, post_shuffle_plan = re.split(
        r"\(\d+\) Exchange", get_physical_plan(queries.balanced_shards(spark, sample))
    )
    assert (
        "crc32(" not in pre_shuffle_plan
        and "crc32(" in post_shuffle_plan
        and "octet_length(" in post_shuffle_plan
    )


@pytest.mark.parametrize("task_bytes", [1 << 30, 9_000])
def test_skewed_keys_are_range_partitioned_within_size_tolerance(spark, task_bytes):
    rng = random.Random(0)
    keys = {
        -(2**63),
        2**63 - 1,
        *range(-500, 2500),
        *(rng.getrandbits(rng.randint(1, 62)) for _ in range(3000)),
    }
    df = create_small_dataframe(
        spark, [(key, rng.randint(0, 60)) for key in keys], "key long, size long"
    )
    rows = collect_in_slot_order(
        assign_shards(
            df, col("key"), col("size"), 7, tolerance=0.01, task_bytes=task_bytes
        )
    )
    assert [row.key for row in rows] == sorted(keys)
    assert shard_sizes(rows) == pytest.approx(
        [sum(shard_sizes(rows)) / 7] * 7, rel=0.01
    )


def test_splitter_is_placed_at_nearest_boundary_of_hot_key(spark):
    sizes_df = create_small_dataframe(
        spark,
        [(1, 10), *[(5, 10)] * 8, (2**63 - 1, 5), (2**63 - 1, 5)],
        "key long, size long",
    )
    assert find_splitters(sizes_df, [30, 70, 99], slack=0) == [
        (5, 10, 1),
        (6, 90, 9),
        (2**63, 100, 11),
    ]
    assert (
        len(collect_in_slot_order(assign_shards(sizes_df, col("key"), col("size"), 50)))
        == 11
    )


def test_large_duplicate_group_is_split_while_small_groups_stay_colocated(documents):
    docs = documents(
        (n, "copy" if n % 3 == 0 else f"{n // 6:04d}") for n in range(6000)
    )
    rows = collect_in_slot_order(shard_documents(docs, 10, tolerance=0.02))
    assert list(Counter(row.shard for row in rows).values()) == pytest.approx(
        [600] * 10, rel=0.02
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert {text for text, count in shards_per_text.items() if count > 1} == {"copy"}


def test_edge_case_rows_preserve_columns_and_are_written_in_slot_order(odd, tmp_path):
    sharded_df = shard_documents(odd, 3, task_bytes=50_000)
    rows = collect_in_slot_order(sharded_df)
    assert Counter(
        (row.doc_id, row.text, row.key, row["odd.name"]) for row in rows
    ) == Counter((*row, "mine", "mine") for row in EDGE_CASE_ROWS)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(Path(tmp_path).glob("shards/shard=*/*.parquet"))
    written_texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert written_texts == [row.text for row in rows]
    assert shard_documents(odd.limit(0), 3).isEmpty()
