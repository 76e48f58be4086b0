"""Vectorized extraction of dense toxicity features from a batch of texts."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boothplan.llm.batches import (
    UPPERCASE,
    DIGITS,
    TextBytes,
    sizes_to_offsets,
    make_byte_mask,
    to_list_array,
    find_true_runs,
    array_from_buffer,
)

# Common insults and swear words in English, German, French and Spanish. Others are learned from the labels.
INSULTS = """
asshole bastard bitch crap creep disgusting dumb fool fuck fucking idiot idiots imbecile jerk loser losers moron morons
pathetic scum shit stupid trash ugly worthless
abschaum arschloch depp dummkopf scheiße trottel versager
abruti connard crétin imbécile merde ordure salaud
basura cabrón estúpido gilipollas idiota imbécil mierda
""".split()
# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi ton vous votre tú usted vosotros".split()

FEATURE_NAMES = (
    "log_words",
    "insult_density",
    "distinct_insults",
    "learnt_density",
    "learnt_evidence",
    "strongest_learnt",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)

# Leetspeak digits and symbols that replace letters, as in "1d10t".
_LEET_TRANSLATION = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IS_MASK_SYMBOL = make_byte_mask(b"@$!*")
_IS_LEET_CHAR = make_byte_mask(DIGITS + b"@$!*")
_COUNTED_BYTES = [make_byte_mask(chars) for chars in (UPPERCASE, b"!?", b".,;:#*$%&@|")]


class NormalizedWords:
    """The lowercased words in a batch of texts, with leetspeak translated back to letters."""

    def __init__(self, texts: pa.Array):
        text_bytes = TextBytes(pc.utf8_lower(texts))
        in_word = text_bytes.alphanumeric()
        symbol_starts, symbol_ends = find_true_runs(
            _IS_MASK_SYMBOL.take(text_bytes.data)
        )
        is_infix = (
            in_word[symbol_starts - 1]
            & in_word[symbol_ends]
            & (symbol_ends - symbol_starts <= 2)
        )
        in_word[symbol_starts[is_infix]] = in_word[symbol_ends[is_infix] - 1] = True
        starts, ends = find_true_runs(in_word)
        word_bytes = text_bytes.data[in_word]
        offsets = sizes_to_offsets(ends - starts)
        leet_word_indices = (
            np.searchsorted(
                offsets, np.flatnonzero(_IS_LEET_CHAR.take(word_bytes)), side="right"
            )
            - 1
        )
        leet_counts = np.bincount(leet_word_indices, minlength=len(starts))

        self.plain = array_from_buffer(
            _LEET_TRANSLATION.take(word_bytes), offsets, pa.string()
        )
        self.obfuscated = (leet_counts > 0) & (leet_counts < ends - starts)
        self.per_text = text_bytes.per_text(starts)
        self.rows = text_bytes.text_of(starts)

    def as_lists(self) -> pa.ListArray:
        """Return one list of words per text."""
        return to_list_array(self.plain, self.per_text)

    def find(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the words that appear in ``terms``, and their indices in that list."""
        term_ids = pc.index_in(self.plain, pa.array(terms, pa.string()))
        return (
            pc.indices_nonzero(term_ids.is_valid()).to_numpy().astype(np.int64),
            term_ids.drop_null().to_numpy(),
        )

    def total(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count or total weight of the words at ``positions`` for each text."""
        return np.bincount(self.rows[positions], weights, len(self.per_text))

    def largest(self, positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the maximum weight of the words at ``positions`` for each text, or 0 if there are none."""
        max_weights = np.zeros(len(self.per_text))
        np.maximum.at(max_weights, self.rows[positions], weights)
        return max_weights

    def first_uses(self, positions: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return indices into ``positions`` for the first occurrence of each term in each text."""
        return np.unique(self.rows[positions] << 32 | term_ids, return_index=True)[1]

    def closeness(
        self, positions: np.ndarray, sorted_targets: np.ndarray
    ) -> np.ndarray:
        """Return the inverse distance from each position to the nearest target in the same text, or 0 if none."""
        if not len(sorted_targets):
            return np.zeros(len(positions))
        neighbors = sorted_targets.take(
            np.searchsorted(sorted_targets, positions) + np.array([[-1], [0]]),
            mode="clip",
        )
        return (
            (self.rows[neighbors] == self.rows[positions])
            / np.maximum(abs(neighbors - positions), 1)
        ).max(axis=0)


def extract_toxicity_features(
    texts: pa.Array, lexicon: Mapping[str, float]
) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text. ``lexicon`` maps learned words to strengths between 0 and 1."""
    words = NormalizedWords(texts)
    raw_bytes = TextBytes(texts)
    word_counts = np.maximum(words.per_text, 1)
    insult_hits, insult_ids = words.find(INSULTS)
    lexicon_hits, lexicon_ids = words.find(list(lexicon))
    pronoun_hits, _ = words.find(SECOND_PERSON)
    strengths = np.array(list(lexicon.values()))[lexicon_ids]
    log_odds = np.log(strengths / (1 - strengths))
    first_occurrences = words.first_uses(lexicon_hits, lexicon_ids)
    toxic_hits = np.union1d(insult_hits, lexicon_hits)
    byte_counts = (
        raw_bytes.per_text(np.flatnonzero(mask.take(raw_bytes.data)))
        for mask in _COUNTED_BYTES
    )
    return np.column_stack(
        [
            np.log(word_counts),
            words.total(insult_hits) / word_counts,
            words.total(insult_hits[words.first_uses(insult_hits, insult_ids)]),
            words.total(lexicon_hits, log_odds) / word_counts,
            words.total(lexicon_hits[first_occurrences], log_odds[first_occurrences]),
            words.largest(lexicon_hits, strengths),
            words.total(pronoun_hits) / word_counts,
            words.largest(toxic_hits, words.closeness(toxic_hits, pronoun_hits)),
            *(count / np.diff(raw_bytes.bounds) for count in byte_counts),
            words.total(np.flatnonzero(words.obfuscated)) / word_counts,
            words.total(toxic_hits[words.obfuscated[toxic_hits]]) / word_counts,
        ]
    )
