"""Load steps shared by all uploads: cast columns, add the load timestamp, overwrite the raw table and count rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import localtimestamp

from boothplan.functions.text import is_blank
from boothplan.sources.schemas import LOAD_TIME
from boothplan.sources.specs import DatasetSpec
from boothplan.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedTable:
    """A table as read back after a load."""

    name: str
    rows: DataFrame
    row_count: int


def apply_spec(raw_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Drop rows with a blank key and cast the fields to their types. Rows with an unparseable key are kept."""
    filtered_df = raw_df.filter(~is_blank(spec.key)) if spec.key else raw_df
    return filtered_df.withColumns(spec.typed_columns())


def log_loaded_table(store: Store, name: str, stored_df: DataFrame) -> LoadedTable:
    """Count and log the rows of a table that has just been written and read back."""
    loaded_table = LoadedTable(name, stored_df, stored_df.count())
    log.info("Loaded %d rows into %s", loaded_table.row_count, store.path(name))
    return loaded_table


def load_raw_table(store: Store, name: str, df: DataFrame) -> LoadedTable:
    """Fully overwrite a raw table, adding the load timestamp to every row."""
    return log_loaded_table(
        store, name, store.replace(name, df.withColumn(LOAD_TIME, localtimestamp()))
    )
