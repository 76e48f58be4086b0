"""Fuzzy string matching within an edit distance of one, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, md5, unhex

from boothplan.operators.joins import join_group_aggregates, hint_shuffle_hash

# A deletion pattern is the deleted position (gap) and the remaining text (rest). Position 0 means no deletion.
_PATTERN_KEYS = ["gap", "rest"]


def _deletion_variants(texts: DataFrame) -> DataFrame:
    """Expand each text to the original string and all of its single-character deletions.

    Deleting any character in a run of repeated characters gives the same string, so ``starts_run`` flags the first.
    """
    return texts.selectExpr(
        "*", "explode(sequence(0, length(text))) AS gap"
    ).selectExpr(
        "*",
        "concat(left(text, gap - 1), substring(text, gap + 1)) AS rest",
        "gap = 1 OR gap > 1 AND substring(text, gap, 1) != substring(text, gap - 1, 1) AS starts_run",
    )


def _hash_patterns(patterns: DataFrame) -> DataFrame:
    """Replace ``rest`` with its 128-bit hash so that the join key has a fixed size regardless of text length."""
    return patterns.withColumn("rest", unhex(md5("rest")))


def _probe_patterns(texts: DataFrame) -> DataFrame:
    """Generate the join keys that find entries within one edit of each text, with the match type in ``relation``."""
    probes = _deletion_variants(texts).selectExpr(
        "text",
        """stack(3,
            if(gap = 0, 'equal', 'replaced'), gap, rest,
            'longer', gap + 1, text,
            if(starts_run, 'shorter', NULL), 0, rest
        ) AS (relation, gap, rest)""",
    )
    return _hash_patterns(probes.filter("relation IS NOT NULL"))


def match_within_one_edit(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """For each distinct ``text``, find the ``entries`` (``text``, ``entry_id``) within an edit distance of one.

    An edit inserts, deletes or replaces one code point. Returns ``text``, ``match_count``, and the
    ``edit_count`` and ``entry_id`` of the best match: fewest edits, then smallest id. Texts without a match
    are omitted.

    Entries are pre-aggregated by deletion pattern before the join. Each probe therefore matches at most one row,
    however many entries are similar, and the cost is linear in the number of texts.
    """
    pattern_counts = (
        _hash_patterns(_deletion_variants(entries))
        .groupBy(*_PATTERN_KEYS)
        .agg(
            count("*").alias("entries"),
            count_if("starts_run").alias("run_starts"),
            F.min("entry_id").alias("entry_id"),
        )
    )
    # An exact match also appears as 'replaced' at every position, so subtract those hits to avoid overcounting.
    match_count_sql = """CASE relation WHEN 'equal' THEN entries * (1 - length(text))
                               WHEN 'longer' THEN run_starts ELSE entries END"""
    return (
        join_group_aggregates(
            _probe_patterns(texts.select("text").distinct()),
            hint_shuffle_hash(pattern_counts),
            _PATTERN_KEYS,
            "inner",
        )
        .groupBy("text")
        .agg(
            expr(f"sum({match_count_sql}) AS match_count"),
            expr("min(if(relation = 'equal', 0, 1)) AS edit_count"),
            expr(
                "coalesce(min(entry_id) FILTER (WHERE relation = 'equal'), min(entry_id)) AS entry_id"
            ),
        )
    )
