"""Read and write a directory of Parquet tables. One job's target directory can be the next job's source."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from boothplan.functions import quoted
from boothplan.operators.small import create_small_dataframe
from boothplan.scratch import new_scratch_path
from boothplan.session import get_parquet_codec, shuffles_released
from boothplan.sources import files
from boothplan.sources.encoded import EncodedTable
from boothplan.sources.schemas import RAW_SCHEMAS

_SUFFIX = ".parquet"


@dataclass(frozen=True)
class Store:
    """Tables stored at ``<root>/<name>.parquet``, each a file or directory. Nothing else in ``root`` is modified."""

    spark: SparkSession
    root: str

    @classmethod
    def for_output(
        cls, spark: SparkSession, target: str | None, purpose: str
    ) -> "Store":
        """Return the store at ``target``, defaulting to a new store in the shared checkpoint directory."""
        return cls(spark, target or new_scratch_path(spark, purpose))

    def folder(self, name: str) -> "Store":
        """Return a store rooted at the given subdirectory."""
        return Store(self.spark, f"{self.root}/{name}")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{name}{_SUFFIX}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted table names that match a glob pattern."""
        return sorted(
            entry.name.removesuffix(_SUFFIX)
            for entry in files.glob_entries(self.spark, self.path(pattern))
        )

    def exists(self, name: str) -> bool:
        """Check whether the table exists, regardless of which tool wrote it."""
        return files.exists(self.spark, self.path(name))

    def marker(self, name: str, operation: str) -> str:
        """Return the path of the marker file that flags an unfinished operation on a table."""
        return f"{self.root}/_{name}.{operation}"

    def is_complete(self, name: str) -> bool:
        """Check that the table exists and has no unfinished full overwrite. External tables count as complete."""
        return self.exists(name) and not files.exists(
            self.spark, self.marker(name, "replacing")
        )

    def is_partitioned(self, name: str) -> bool:
        """Check whether all of a table's data files are in subdirectories, as partition overwrites require."""
        path = self.path(name)
        return not (
            files.is_file(self.spark, path)
            or files.glob_entries(self.spark, f"{path}/*{_SUFFIX}")
        )

    def modified_ms(self, name: str) -> int:
        """Return the table's last modification time in milliseconds, or 0 if it does not exist."""
        entries = files.glob_entries(self.spark, self.path(name)) + files.glob_entries(
            self.spark, f"{self.path(name)}/*"
        )
        return max((entry.modified_ms for entry in entries), default=0)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table with the given or declared schema, falling back to the schema of its files."""
        schema = schema or RAW_SCHEMAS.get(name)
        return (
            self.spark.read.schema(schema).parquet(self.path(name))
            if schema
            else self.read_as_stored(name)
        )

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name, schema)
            if self.exists(name)
            else create_small_dataframe(self.spark, [], schema)
        )

    def read_partitions(
        self, name: str, schema: str, column: str, values: Iterable[str]
    ) -> DataFrame:
        """Read the given top-level partitions without listing the others. ``values`` must not need path escaping."""
        partition_paths = (f"{self.path(name)}/{column}={value}" for value in values)
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return (
            reader.parquet(*existing_paths)
            if existing_paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, including undeclared columns."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a file stream, using its declared schema."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a literal path as a directory. A glob pattern can also match a single file.
        return reader.parquet(f"{self.root}/{{{name}{_SUFFIX}}}")

    def _overwrite(
        self,
        name: str,
        df: DataFrame | EncodedTable,
        partition_by: Sequence[str],
        mode: str,
    ) -> None:
        if isinstance(df, EncodedTable):
            df.overwrite(self.path(name), partition_by, mode)
            return
        writer = df.write.options(
            partitionOverwriteMode=mode, compression=get_parquet_codec(self.spark)
        )
        with shuffles_released(df.sparkSession):
            writer.parquet(
                self.path(name), mode="overwrite", partitionBy=list(partition_by)
            )

    def replace(
        self, name: str, df: DataFrame | EncodedTable, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire table and return it as read back from storage."""
        with files.marked_until_done(self.spark, self.marker(name, "replacing")):
            self._overwrite(name, df, partition_by, "static")
        stored_df = self.read(name, df.schema)
        return (
            stored_df.select(*map(quoted, df.schema.names))
            if partition_by
            else stored_df
        )

    def replace_partitions(
        self, name: str, df: DataFrame | EncodedTable, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df``. They are committed after all have been written."""
        self._overwrite(name, df, partition_by, "dynamic")

    def empty_partitions(
        self,
        name: str,
        partition_by: Sequence[str],
        values: Iterable[str],
        *prefix: str,
    ) -> None:
        """Truncate the partitions whose first partition column is in ``values``.

        If given, ``prefix`` fixes the values of the leading partition columns, and ``values`` applies to the next one.
        """
        static_columns = partition_by[: len(prefix) + 1]
        dynamic_columns = partition_by[len(prefix) + 1 :]
        values = list(values)
        if not values or not files.glob_entries(
            self.spark, f"{self.path(name)}/{static_columns[0]}=*"
        ):
            return
        empty_df = create_small_dataframe(
            self.spark, [], self.read_as_stored(name).drop(*static_columns).schema
        )
        reader = self.spark.read.schema(
            empty_df.withColumns(dict.fromkeys(static_columns, lit(""))).schema
        )
        view = f"boothplan_{uuid.uuid4().hex}"
        reader.option("partitionOverwriteMode", "static").parquet(
            self.path(name)
        ).createTempView(view)
        partition_spec = ", ".join(
            [*(f"{column} = :{column}" for column in static_columns), *dynamic_columns]
        )
        try:
            for value in values:
                statement = f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT * FROM {{no_rows}}"
                self.spark.sql(
                    statement,
                    dict(zip(static_columns, (*prefix, value), strict=True)),
                    no_rows=empty_df,
                )
        finally:
            self.spark.catalog.dropTempView(view)
