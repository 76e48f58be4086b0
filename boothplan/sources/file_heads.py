"""Detect CSV headers by reading only the first few kilobytes of each file, regardless of its size."""

import csv
import io
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from boothplan.errors import InvalidInputError
from boothplan.sources import files

# Number of bytes to read when looking for the header, on the first attempt and on the retry.
HEADER_READ_SIZES = (8_000, 120_000)
_MAX_CONCURRENT_READS = 32


class CsvHeader(NamedTuple):
    """A file's ``header`` cells, the number of non-empty ``rows`` up to and including it, and its line terminator."""

    header: tuple[str, ...]
    rows: int
    line_end: str


def parse_csv_header(
    text: str, header_row: int, is_whole_file: bool
) -> CsvHeader | None:
    """Parse record number ``header_row`` as the header, or return None if ``text`` does not contain it in full.

    As in spreadsheets, a quote only starts a quoted field at the beginning of that field. Quoted fields may span
    lines, and their line breaks may differ from the record terminator.
    """
    buffer = io.StringIO(text, newline="")
    records = list(islice(csv.reader(buffer), header_row))
    if len(records) < header_row or not is_whole_file and buffer.tell() == len(text):
        return None
    line_end = next(
        (sep for sep in ("\r\n", "\r") if text.endswith(sep, 0, buffer.tell())), "\n"
    )
    return CsvHeader(tuple(records[-1]), sum(map(bool, records)), line_end)


def _ends_within_quotes(text: str) -> bool:
    """Detect an unclosed quote: an appended blank line then joins the last field instead of forming its own record."""
    return list(csv.reader(io.StringIO(f"{text}\r\n\r\n", newline="")))[-1] != []


def _read_csv_header(
    spark: SparkSession, path: str, header_row: int
) -> CsvHeader | None:
    for size in HEADER_READ_SIZES:
        prefix = files.read_first_bytes(spark, path, size)
        text = prefix.decode("utf-8-sig", "replace")
        is_whole_file = len(prefix) < size
        if (
            (header := parse_csv_header(text, header_row, is_whole_file))
            or is_whole_file
            and not _ends_within_quotes(text)
        ):
            return header
    raise InvalidInputError(
        f"{path} has no header within its first {size} bytes. Is a quote above it left open?"
    )


def group_files_by_header(
    spark: SparkSession, path: str, header_row: int
) -> dict[CsvHeader, list[str]]:
    """Group the input files at ``path`` by header, skipping files that end before the header row."""
    input_files = list(map(unquote, spark.read.text(path).inputFiles()))
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        for file, header in zip(
            input_files,
            pool.map(
                lambda file: _read_csv_header(spark, file, header_row), input_files
            ),
        ):
            files_by_header[header].append(file)
    return {header: paths for header, paths in files_by_header.items() if header}


def row_number_in_file(file_col: Column) -> Column:
    """Return each row's 1-based number within its file, in scan order. Apply directly to a scan of unsplit files.

    This avoids the full shuffle and sort of a window function. Only a hash of the file name is passed to the UDF.
    """

    @arrow_udf("long")
    def assign_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_hash, last_row_number = None, 0
        for hashes in (batch.to_numpy() for batch in batches):
            indices = np.arange(len(hashes))
            is_file_start = np.append(hashes[0] != last_hash, hashes[1:] != hashes[:-1])
            row_numbers = (
                indices
                + 1
                - np.maximum.accumulate(
                    np.where(is_file_start, indices, -last_row_number)
                )
            )
            last_hash = hashes[-1]
            last_row_number = row_numbers[-1]
            yield pa.array(row_numbers)

    return assign_row_numbers.asNondeterministic()(xxhash64(file_col))
