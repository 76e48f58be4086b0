"""Test Spark session memory management for long-running jobs."""

import re
from pathlib import Path

from boothplan.session import release_driver_memory

BLOCK_BYTES, BLOCKS = 100_000, 1_500


def get_resident_bytes(pid: int) -> int:
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
    )


def test_release_driver_memory_returns_freed_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark._jvm.ProcessHandle.current().pid()
    allocate = platform.allocateMemory
    copy = platform.copyMemory
    free = platform.freeMemory
    blocks = sorted(allocate(BLOCK_BYTES) for _ in range(BLOCKS))
    for block in blocks[1:]:
        copy(None, blocks[0], None, block, BLOCK_BYTES)
    # Keep some blocks allocated so the allocator does not automatically return the freed ones to the OS.
    in_use = blocks[::-50]
    for block in set(blocks) - set(in_use):
        free(block)
    rss_before = get_resident_bytes(pid)
    release_driver_memory(spark)
    released_bytes = rss_before - get_resident_bytes(pid)
    for block in in_use:
        free(block)
    assert released_bytes > BLOCKS * BLOCK_BYTES / 2
