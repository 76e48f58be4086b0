"""Synthetic text data for the tests."""

import random

_SYLLABLES = "ka lo mi ren tas vo ul ein dor é ña ßu".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate seeded random sentences of synthetic words, with a few sentences per line."""
    rng, sentences = random.Random(str(seed)), []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        num_words -= length
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "two\twords\n",
    "a a a a",
    "a b c d a b c\n\nx\n \nx\n \nx\r\n",
    "É é 𠮷 😀\u00a0no break\u0085 \0 #*$%&|<> <|endoftext|>",
    "x" * 70_000,
    generate_text("long", 40_000),
    generate_text("plain", 120),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (11, generate_text("plain", 120)),
    (11, generate_text("same id", 120)),
    (None, generate_text("plain", 120)),
    (None, generate_text("no id", 120)),
    (None, None),
    (-(2**63), generate_text("smallest id", 60)),
]
CLASHING_COLUMNS = (
    *(
        "row",
        "row_key",
        "key",
        "size",
        "part",
        "order",
        "shard",
        "slot",
        "words",
        "seed",
        "place",
        "item_id",
        "token",
    ),
    *(
        "count",
        "score",
        "label",
        "quality",
        "toxic",
        "kept",
        "held_out",
        "fingerprint",
        "n_words",
        "odd.name",
    ),
    *(
        "n_chars",
        "word",
        "number",
        "rest",
        "text_hash",
        "terms",
        "query",
        "first_key",
        "mask",
    ),
)
