"""Fixtures for small test corpora. All text that is not read from the sample tables is synthetic."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from boothplan.operators.small import create_small_dataframe
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(spark) -> Callable[[Iterable[tuple]], DataFrame]:
    """Factory that builds a DataFrame from ``(doc_id, text)`` tuples."""
    return lambda rows: create_small_dataframe(
        spark, rows, "doc_id long, text string"
    ).coalesce(2)


@pytest.fixture(scope="session")
def odd(documents) -> DataFrame:
    """Edge-case documents, with extra columns whose names collide with those the operators use internally."""
    return documents(EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS)
    )


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
