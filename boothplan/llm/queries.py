"""Entry points that run each corpus operator with production settings over a full table in a source directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from boothplan.errors import MissingInputError
from boothplan.llm.chain_crf import ChainCrf
from boothplan.llm.decontamination import find_contamination
from boothplan.llm.language_model import score_language
from boothplan.llm.line_quality import MIN_SCORE, fit_line_model, quality_score
from boothplan.llm.packing import pack_by_retrieval
from boothplan.llm.pii import fit_pii_model, detect_pii
from boothplan.llm.pii_patterns import PATTERN_KINDS
from boothplan.llm.quality_rules import build_quality_report
from boothplan.llm.ranked_search import SearchIndex
from boothplan.llm.sharding import document_size, shard_documents
from boothplan.llm.simhash import cluster_near_duplicates
from boothplan.llm.texts import in_fold, text_or_empty
from boothplan.llm.token_counts import count_pieces
from boothplan.llm.toxicity import fit_toxicity_model, toxicity_score
from boothplan.llm.url_filter import classify_urls
from boothplan.llm.url_rules import ALLOW, BLOCK, Rules, UrlRule
from boothplan.sources.store import Store

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
NUM_SHARDS = 40
MIN_TOXIC_SCORE = 0.5
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return Store(spark, source).read("documents")


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return Path(tokenizer_dir, name)


def _is_label_held_out() -> Column:
    return in_fold(5, 0)


def _read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return Store(spark, source).read("labels").filter(~_is_label_held_out())


def _classify_by_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_label_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_model(spark: SparkSession, source: str) -> ChainCrf:
    """Fit the line quality model on the ``documents`` and ``labels`` tables, holding out one fifth of the ids."""
    return fit_line_model(
        _read_documents(spark, source), _read_training_labels(spark, source)
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each piece with its token ids and their CRC-32."""
    pieces = pack_by_retrieval(docs, _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def retrieval_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack BM25 neighbours into the same sequences and return the position of every document piece."""
    return packed_pieces(_read_documents(spark, source), tokenizer_dir).drop(
        "token_ids"
    )


def quality_cascade(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes all quality rules."""
    return build_quality_report(_read_documents(spark, source)).drop("rejected_by")


def simhash_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_documents(spark, source))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def context_tree_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under byte and word models, holding out one seventh of the ids."""
    return score_language(_read_documents(spark, source), held_out=in_fold(7, 2))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that share 11 of 13 consecutive words with an item in the ``benchmark`` table."""
    return find_contamination(
        _read_documents(spark, source), Store(spark, source).read("benchmark")
    )


def line_quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's expected fraction of good lines, and whether it meets the threshold to be kept."""
    return _classify_by_threshold(
        _read_documents(spark, source),
        quality_score(quality_model(spark, source)),
        MIN_SCORE,
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's pattern match counts by kind, a SHA-256 digest of those matches, and all PII spans."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _read_documents(spark, source)
    pattern_matches = F.filter("findings", lambda span: span.by_pattern)
    return docs.select(
        "doc_id", detect_pii(fit_pii_model(docs)).alias("findings")
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        size("findings").cast("long").alias("n_spans"),
    )


def unigram_token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    return count_pieces(
        _read_documents(spark, source),
        _tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label, holding out one fifth of the ids."""
    docs = _read_documents(spark, source)
    model = fit_toxicity_model(docs, _read_training_labels(spark, source))
    return _classify_by_threshold(docs, toxicity_score(model), MIN_TOXIC_SCORE)


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of 40 byte-balanced shards. Changing the count requires a full reshard."""
    sharded = shard_documents(
        _read_documents(spark, source).select("doc_id", "text"), NUM_SHARDS
    )
    return sharded.withColumns(
        {"size": document_size(), "text_crc32": crc32(text_or_empty())}
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def ranked_search(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each item in the ``benchmark`` table."""
    return SearchIndex.build(_read_documents(spark, source)).search(
        Store(spark, source).read("benchmark")
    )


def url_verdicts(
    spark: SparkSession, source: str, rules: Rules = URL_RULES
) -> DataFrame:
    """Classify each row of the ``pages`` table as allowed or blocked, with the deciding rule or words."""
    pages = Store(spark, source).read("pages").select("page_id", "url")
    return classify_urls(pages, rules).selectExpr("page.page_id", "* EXCEPT (page)")
