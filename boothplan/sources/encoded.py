"""Tables whose Parquet files are encoded in tasks by Arrow's columnar writer instead of Spark's row-based one."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from boothplan.session import get_parquet_codec, shuffles_released
from boothplan.sources import files

_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4"} | {
    name: name for name in ("none", "snappy", "gzip", "zstd")
}
_PARQUET_MAGIC = "PAR1"


def get_arrow_codec(spark: SparkSession) -> str | None:
    """Return Arrow's name for the session's Parquet codec, or None if there is no equivalent."""
    return _ARROW_CODECS.get(get_parquet_codec(spark).lower())


def encode(table: pa.Table, codec: str) -> bytes:
    """Serialize ``table`` as the ``content`` of an :class:`EncodedTable` file: Parquet without the trailing magic bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression=codec, store_schema=False)
    return sink.getvalue()[: -len(_PARQUET_MAGIC)].to_pybytes()


@dataclass(frozen=True)
class EncodedTable:
    """A pre-encoded table and its ``schema``. ``parts`` has one row per file: the partition columns and ``content``."""

    parts: DataFrame
    schema: StructType

    def limit(self, file_count: int) -> "EncodedTable":
        """Return a subset of the table with at most ``file_count`` complete files."""
        return EncodedTable(self.parts.limit(file_count), self.schema)

    def overwrite(self, path: str, partition_by: Sequence[str], mode: str) -> None:
        """Overwrite the table at ``path``, or in ``dynamic`` mode only the partitions being written.

        Spark has no binary writer, but its text writer passes bytes through: each file is written as one line, with the
        Parquet magic bytes as the separator. Spark thus still handles file system access, task retries and the commit.
        """
        lines_df = self.parts.select(*partition_by, col("content").cast("string"))
        writer = lines_df.write.mode("overwrite").options(
            partitionOverwriteMode=mode, maxRecordsPerFile=1
        )
        with shuffles_released(lines_df.sparkSession):
            writer.partitionBy(*partition_by).text(
                path, compression="none", lineSep=_PARQUET_MAGIC
            )
        part_file_glob = (
            f"{files.literal_pattern(path)}/{'*/' * len(partition_by)}part-*"
        )
        files.change_extension(
            lines_df.sparkSession, part_file_glob, ".txt", ".parquet"
        )
