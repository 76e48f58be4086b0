"""Filter web pages by URL alone: first by host and path rules, then by keyword matching.

The vocabulary follows Penedo et al., "The RefinedWeb Dataset for Falcon LLM" (2023): a single strict term blocks a
URL, while soft terms, which also have harmless uses, block it only in combination. One Aho-Corasick automaton matches
all terms across a batch of URLs, so the cost does not grow with the vocabulary and no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, regexp_extract, struct, when

from boothplan.functions import ColumnOrName
from boothplan.llm.batches import (
    UPPERCASE,
    NON_ASCII,
    TextBytes,
    make_byte_mask,
    to_list_array,
    apply_text_udf,
)
from boothplan.llm.texts import lower_ascii, text_or_empty
from boothplan.llm.url_rules import ALLOW, BLOCK, Rules, with_longest_matching_rule

# Terms that identify adult, gambling, pharma spam and piracy sites. A "*" wildcard allows more letters on that side.
STRICT_TERMS = (
    "*porn*",
    "*hentai*",
    "*sexcam*",
    "*camgirl*",
    "xxx",
    "nsfw",
    "milf",
    "*onlinecasino*",
    "*freespins*",
    "*sportsbetting*",
    "viagra*",
    "cialis",
    "*warez*",
    "keygens",
)
# Terms that are common on such sites but also appear elsewhere, weighted from 1 (weak signal) to 3 (strong signal).
SOFT_TERMS = {
    "adult": 1,
    "cam": 1,
    "cams": 2,
    "dating": 1,
    "erotic": 3,
    "escort": 2,
    "escorts": 3,
    "fetish": 3,
    "girls": 1,
    "hookup": 3,
    "hot": 1,
    "naked": 2,
    "nude": 3,
    "nudes": 3,
    "sex": 2,
    "sexy": 3,
    "webcam": 1,
    "bet": 2,
    "bets": 3,
    "betting": 3,
    "blackjack": 3,
    "bonus": 1,
    "casino": 3,
    "casinos": 3,
    "gambling": 2,
    "jackpot": 3,
    "lottery": 2,
    "poker": 2,
    "roulette": 3,
    "slots": 2,
    "spins": 2,
    "win": 1,
    "buy": 1,
    "cheap": 2,
    "crack": 2,
    "free": 1,
    "keygen": 3,
    "loans": 2,
    "payday": 2,
    "pharmacy": 2,
    "pills": 3,
    "replica": 2,
    "torrent": 2,
}

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_IS_LETTER = make_byte_mask(UPPERCASE.lower() + NON_ASCII)
_TERM_HITS_SCHEMA = (
    "strict_hits int, soft_hits int, soft_weight int, terms array<string>"
)


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms that block a URL: any strict term, or distinct soft terms that reach both the minimum count and weight.

    Terms must be lowercase. A term matches only if it has no adjacent letter, except on a side with a ``*`` wildcard:
    ``sex`` matches ``sex4you``, but not ``essex.example`` or ``sextant``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, int] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: int = 4


def _normalize_urls(urls: pa.Array) -> pa.Array:
    """Percent-decode and lowercase the URLs, so that encoded terms still match."""
    is_encoded = pc.match_substring(urls, "%")
    decoded = pa.array(map(unquote, urls.filter(is_encoded).to_pylist()), urls.type)
    return pc.utf8_lower(pc.replace_with_mask(urls, is_encoded, decoded))


class _TermMatcher:
    """An Aho-Corasick matcher for a vocabulary. It treats each UTF-8 byte as one character."""

    def __init__(self, vocabulary: UrlVocabulary):
        patterns = [*vocabulary.strict, *vocabulary.soft]
        terms = [pattern.strip("*") for pattern in patterns]
        if len(set(terms)) < len(terms) or any(
            term.lower().split() != [term] for term in terms
        ):
            raise ValueError(
                "Terms must be distinct, in lower case and without white space."
            )
        self._terms = pa.array(terms, pa.string())
        self._sizes = pc.binary_length(self._terms).to_numpy()
        self._open_before = np.array(
            [pattern.startswith("*") for pattern in patterns], bool
        )
        self._open_after = np.array(
            [pattern.endswith("*") for pattern in patterns], bool
        )
        self._is_strict = np.arange(len(terms)) < len(vocabulary.strict)
        self._weights = np.array(
            [0] * len(vocabulary.strict) + list(vocabulary.soft.values()), np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms):
            self._automaton.add_word(term.encode().decode("latin-1"), term_id)
        self._automaton.make_automaton()

    def _matches(self, url_bytes: TextBytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and term ID of each match that passes its boundary checks. URLs are newline-terminated."""
        matches = (
            self._automaton.iter(url_bytes.data.tobytes().decode("latin-1"))
            if len(self._terms)
            else ()
        )
        match_ends, term_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        has_valid_start = (
            self._open_before[term_ids]
            | ~_IS_LETTER[url_bytes.data[match_ends - self._sizes[term_ids]]]
        )
        is_valid = has_valid_start & (
            self._open_after[term_ids] | ~_IS_LETTER[url_bytes.data[match_ends + 1]]
        )
        return url_bytes.text_of(match_ends[is_valid]), term_ids[is_valid]

    def __call__(self, urls: pa.Array) -> pa.Array:
        def sum_per_url(
            rows: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(rows, weights, len(urls)).astype(np.int32)

        rows, term_ids = self._matches(TextBytes(_normalize_urls(urls)))
        strict_hits = sum_per_url(rows, self._is_strict[term_ids])
        rows, term_ids = np.divmod(
            np.unique(rows * len(self._terms) + term_ids), max(len(self._terms), 1)
        )
        soft_hits = sum_per_url(rows, ~self._is_strict[term_ids])
        soft_weight = sum_per_url(rows, self._weights[term_ids])
        fields = [
            strict_hits,
            soft_hits,
            soft_weight,
            to_list_array(self._terms.take(term_ids), sum_per_url(rows)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["strict_hits", "soft_hits", "soft_weight", "terms"]
        )


def term_hits(url: ColumnOrName, vocabulary: UrlVocabulary) -> Column:
    """Return a URL's total ``strict_hits``, distinct ``soft_hits``, their ``soft_weight``, and matched ``terms``."""
    return apply_text_udf(_TermMatcher(vocabulary), _TERM_HITS_SCHEMA, url)


def classify_urls(
    pages: DataFrame, rules: Rules = (), vocabulary: UrlVocabulary = UrlVocabulary()
) -> DataFrame:
    """Classify each page's ``url`` by the longest matching rule, falling back to the vocabulary.

    Returns the input row as the struct ``page``, plus ``host``, ``path``, the matched ``rule`` (its host and path, or
    null), the ``verdict``, and the fields of :func:`term_hits`. The host runs from the first ``://`` to the next ``/``,
    ``?`` or ``#``, with ASCII letters lowercased; the path runs from there to the next ``?`` or ``#``. ``rules`` is a
    list of ``UrlRule`` or a DataFrame of any size; see ``with_longest_matching_rule``.

    A null or empty URL is allowed and, like a URL without ``://``, has an empty host and path. Long URLs are not
    truncated. The verdict depends only on the URL, so duplicate rows get the same verdict, regardless of the names of
    their other columns. Empty input returns no rows.
    """
    url = text_or_empty("url")
    parsed_pages = pages.select(
        struct("*").alias("page"),
        lower_ascii(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        term_hits("url", vocabulary).alias("hits"),
    )
    hits = col("hits")
    meets_soft_thresholds = (hits.soft_hits >= vocabulary.min_soft_terms) & (
        hits.soft_weight >= vocabulary.min_soft_weight
    )
    vocabulary_verdict = when(
        (hits.strict_hits > 0) | meets_soft_thresholds, BLOCK
    ).otherwise(ALLOW)
    return with_longest_matching_rule(parsed_pages, rules).select(
        "page",
        "host",
        "path",
        concat("rule.host", "rule.path").alias("rule"),
        coalesce("rule.verdict", vocabulary_verdict).alias("verdict"),
        "hits.*",
    )


def drop_blocked_pages(
    pages: DataFrame, rules: Rules = (), vocabulary: UrlVocabulary = UrlVocabulary()
) -> DataFrame:
    """Return the pages that :func:`classify_urls` allows, with all their columns unchanged."""
    return (
        classify_urls(pages, rules, vocabulary)
        .filter(col("verdict") == ALLOW)
        .select("page.*")
    )
