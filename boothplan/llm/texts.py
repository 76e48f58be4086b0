"""Column expressions and helpers shared by the document operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from boothplan.functions import ColumnOrName
from boothplan.operators.joins import materialize_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: ColumnOrName) -> Column:
    """Tokenize the text on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key(docs: DataFrame) -> Column:
    """Return a compact, non-null join key. Its text hash distinguishes rows with null or duplicate ids."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose :func:`row_key` is not in ``excluded.row_key``, keeping all columns."""
    keys = materialize_lookup(excluded.select("row_key"), "unwanted-rows")
    return docs.join(keys, row_key(docs) == keys["row_key"], "left_anti")


def bottom_k_sample(df: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` distinct rows with the smallest ``draw``, which must be a 64-bit hash.

    Hashes far too large to be in the bottom ``k`` are filtered out map-side. Otherwise every task would send its own
    ``k`` rows, and the amount of data collected would grow with the table.
    """
    fraction = (2 * k + 100) / max(df.count(), 1)
    return (
        df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy("draw")
        .limit(k)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled ids by hash, returning ``draw``, ``label`` (0 or 1) and ``text``.

    Null labels are ignored, and an id with conflicting labels gets label 1. The sampled labels are broadcast to
    avoid shuffling the text.
    """
    labels_by_id = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_col).cast("int") > 0).cast("int").alias("label"))
    )
    sampled_labels = bottom_k_sample(
        labels_by_id.withColumn("draw", xxhash64("doc_id")), max_documents
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
