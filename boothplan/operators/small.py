"""Helpers for tables that are expected to be small, such as calendars and reports. Their size is always checked."""

from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from boothplan.errors import InvalidInputError
from boothplan.scratch import materialize

MAX_SMALL_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Maps each size-checked DataFrame to its in-memory copy, or to None if it is too large.
_size_check_cache: WeakKeyDictionary[DataFrame, DataFrame | None] = WeakKeyDictionary()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Using Arrow avoids running a job in a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect a small result, such as a job's months, to the driver. Raise if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise InvalidInputError(f"Found more than {max_rows} {description}.")
    return rows


def _size_in_bytes_sql(column: str, kind: DataType) -> str:
    """Return SQL for a value's size in bytes: exact for strings and binary, estimated for other types."""
    if isinstance(kind, StringType | BinaryType):
        return f"zeroifnull(octet_length({column}))"
    if isinstance(kind, ArrayType | MapType | StructType):
        return f"zeroifnull(octet_length(string({column})))"
    return "8"


def _fetch_if_small(df: DataFrame) -> pa.Table | None:
    """Fetch all rows, or return None if they exceed the limits. The size check itself also stays within the limits.

    For a row above the per-row byte budget, the first fetch returns only its size. If there is such a row and the
    total is within the limits, all rows are fetched again in full.
    """
    names = [f"c{index}" for index in range(len(df.schema))]
    row_bytes = expr(
        " + ".join(
            [
                "0L",
                *(
                    _size_in_bytes_sql(name, field.dataType)
                    for name, field in zip(names, df.schema)
                ),
            ]
        )
    )
    row_if_small = when(
        row_bytes <= MAX_BROADCAST_BYTES // MAX_SMALL_ROWS,
        struct("*").cast(df.schema.toNullable()),
    )
    sized_df = df.toDF(*names).select(
        row_if_small.alias("row"), row_bytes.alias("bytes")
    )
    head = sized_df.limit(MAX_SMALL_ROWS + 1).toArrow()
    if (
        head.num_rows > MAX_SMALL_ROWS
        or pc.sum(head["bytes"], min_count=0).as_py() > MAX_BROADCAST_BYTES
    ):
        return None
    if head["row"].null_count:
        return df.toArrow()
    return pa.table(head["row"].flatten(), df.columns)


def small_copy(df: DataFrame) -> DataFrame | None:
    """Return an in-memory copy of ``df``, or None if it exceeds the limits. The result is cached per DataFrame."""
    if df not in _size_check_cache:
        arrow_table = _fetch_if_small(df)
        _size_check_cache[df] = (
            None
            if arrow_table is None
            else df.sparkSession.createDataFrame(arrow_table, df.schema)
        )
    return _size_check_cache[df]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a join side if its measured size is within the limits; otherwise leave it to a shuffle join.

    The broadcast reuses the rows from the size check, so a small side with narrow rows is computed only once.
    """
    local_df = small_copy(df)
    return df if local_df is None else broadcast(local_df)


def checkpoint_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`broadcast_if_small`, but always truncate the lineage, as iterative algorithms require."""
    local_df = small_copy(df)
    return materialize(df, purpose) if local_df is None else broadcast(local_df)
