"""Versioned tables that are rewritten from their own previous contents without exposing partial writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from boothplan.errors import MissingInputError
from boothplan.sources import files
from boothplan.sources.store import Store

_NUM_COPIES = 3
_VERSION_MARKER_PREFIX = "_version_"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as three plain Parquet copies that are written in rotation.

    A copy is committed only once its marker file exists, so readers still see the previous version while a
    write is in progress or after it is interrupted. Concurrent writers are not supported.
    """

    store: Store
    name: str

    @property
    def _copies(self) -> Store:
        return self.store.folder(f"{self.name}.versions")

    @staticmethod
    def _copy(version: int) -> str:
        return f"copy_{version % _NUM_COPIES}"

    def _markers(self) -> dict[int, files.FileEntry]:
        entries = files.glob_entries(
            self.store.spark, f"{self._copies.path('copy_*')}/{_VERSION_MARKER_PREFIX}*"
        )
        return {
            int(marker.name.removeprefix(_VERSION_MARKER_PREFIX)): marker
            for marker in entries
        }

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none yet."""
        return max(self._markers(), default=None)

    def modified_ms(self) -> int:
        """Return the commit time of the latest version in epoch milliseconds, or 0 if there is none yet."""
        return max(
            (marker.modified_ms for marker in self._markers().values()), default=0
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read one of the last three versions, defaulting to the latest."""
        markers = self._markers()
        version = max(markers, default=0) if version is None else version
        if version not in markers:
            raise MissingInputError(
                f"Table {self.name} in {self.store.root} has no version {version}."
            )
        return self._copies.read_as_stored(self._copy(version))

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write a version, defaulting to the next one, and return it as read back from storage."""
        if version is None:
            version = max(self._markers(), default=-1) + 1
        written_df = self._copies.replace(self._copy(version), df)
        files.touch(
            self.store.spark,
            f"{self._copies.path(self._copy(version))}/{_VERSION_MARKER_PREFIX}{version}",
        )
        return written_df
