"""Synthetic training data for an unannotated corpus: fake PII and hard negatives injected into its text.

Every value is generated at random from a template; none is taken from a real person.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from boothplan.llm.pii_patterns import KINDS, Span, extract_digits, is_card, passes_luhn
from boothplan.llm.pii_segments import CUES, KEY_PREFIXES, TRIGGER_PATTERN
from boothplan.llm.semi_crf import Example
from boothplan.llm.texts import bottom_k_sample, text_or_empty

# Template syntax: # is a random digit, {name} is a sampled placeholder, and «» delimit the PII span.
_TEMPLATES = {
    "email": (
        "«{word}@{word}.com»",
        "«{word}.##@{word}#.example.org»",
        "«{word} [at] {word} [dot] com»",
        "«{word}(at){word}.org»",
        "«{word}.{word} (at) {word} (dot) net»",
        "«{word} @ {word}.com»",
        "«{word}.{word} [at] {word}.org»",
    ),
    "ip": ("«{octet}.{octet}.{octet}.{octet}»",),
    "card": (
        "«################»",
        "«###############»",
        "«#### #### #### ####»",
        "«####-####-####-####»",
        "«####.####.####.####»",
        "«#### ###### #####»",
    ),
    "phone": (
        "«+# (###) ###-####»",
        "«+## ### #######»",
        "«+## # ## ## ## ##»",
        "«+#-###-###-####»",
        "«+###########»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "{phone}: «### ### ####»",
        "{phone} «##########»",
        "{phone} «###-###-####»",
        "{phone} «(###) ###-####»",
    ),
    "ssn": ("«###-##-####»", "{ssn}: «###-##-####»", "{ssn} «#########»"),
    "secret": (
        "{secret}=«{code}»",
        '{secret} = "«{code}»"',
        "{secret}: «{code}»",
        "«{key}»",
        "{secret} «{key}»",
        "{word}_{secret}=«{letters}»",
        '{secret}_{word} = "«{letters}»"',
        "{secret} is «{code}»",
        "{secret} «{code}»",
        "{secret}='«{code}»'",
    ),
    "name": (
        "{name}. «{Word}»",
        "{name}. «{Word} {Word}»",
        "{name} «{Word} {Word}»",
        "{introduction} is «{Word} {Word}»",
        "{introduction}: «{Word} {Word}»",
        "{introduction} «{Word} {Word}»",
        "{introduction}, «{Word} {Word}»",
    ),
    "harmless": (
        "#",
        "##",
        "####",
        "#.#",
        "#.#.#",
        "{harmless} #.#",
        "{harmless} #",
        "{harmless} ##########",
        "{harmless} {code}",
        "{code}",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "$##.##",
        "#,###,###",
        "## %",
        "####-####",
        "(####)",
        "+##",
        "################",
        "#### #### #### ####",
        "##########",
        "#########",
        "3##.###.4##.###",
        "## ## ##",
        "### ### ####",
        "{secret} {word}",
        "{secret}. {Word}",
        "{name} {word}",
        "@{word}",
        "{word} @ {word}",
        "{word}#",
        "{Word} {Word} ####",
        "{phone} {word}",
        "{word}.com",
        "{secret} is {word}",
        "{word}={word}",
        "{introduction} is {word}",
        "{introduction}. {Word}",
        "{Word} {Word}",
    ),
}
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_uppercase + "234567",
    string.ascii_letters,
)
_PASSAGE_CHARS = 160
_MAX_CONTEXT_WORDS = 4


def _sample_placeholder_value(placeholder: str, rng: random.Random) -> str:
    if placeholder in CUES:
        return rng.choice((str.lower, str.title, str.upper))(
            rng.choice(CUES[placeholder])
        )
    if placeholder == "octet":
        return str(rng.randrange(256))
    if placeholder in ("word", "Word"):
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        return word.title() if placeholder == "Word" else word
    if placeholder == "letters":
        return rng.choice((str.lower, str.title, str.upper))(
            _sample_placeholder_value("word", rng)
            + _sample_placeholder_value("word", rng)
        )
    if placeholder == "key":
        return rng.choice(KEY_PREFIXES) + "".join(
            rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 39))
        )
    chars = rng.choices(string.ascii_letters + string.digits, k=rng.randint(6, 38))
    return "x" + "".join(chars) + rng.choice(string.digits)


def _generate_synthetic_item(kind: str, rng: random.Random) -> list[str]:
    """Render a random template as ``[prefix, pii, suffix]``, or as ``[text]`` for a negative example."""
    template = re.sub(
        r"\{(\w+)\}",
        lambda match: _sample_placeholder_value(match[1], rng),
        rng.choice(_TEMPLATES[kind]),
    )
    while True:
        text = re.sub("#", lambda _: rng.choice(string.digits), template)
        if (
            passes_luhn(extract_digits(text))
            if kind == "card"
            else "#" not in template or not is_card(text)
        ):
            return re.split("[«»]", text)


def inject_synthetic_pii(passage: str, rng: random.Random) -> Example:
    """Build an annotated line of one to three synthetic items among words from ``passage``, skipping possible PII."""
    words = [
        word for word in passage.split() if not re.search(TRIGGER_PATTERN, word)
    ] or [_sample_placeholder_value("word", rng)]
    line, spans = "", []
    for _ in range(rng.randint(1, 3)):
        line += "".join(
            f"{word} "
            for word in rng.choices(words, k=rng.randint(0, _MAX_CONTEXT_WORDS))
        )
        kind = rng.choice(KINDS) if rng.random() < 0.6 else "harmless"
        prefix, *rest = _generate_synthetic_item(kind, rng)
        line += prefix
        if rest:
            spans.append(Span(kind, len(line), len(line) + len(rest[0])))
        line += "".join(rest) + rng.choice(("", "", "", ".", ",", "!")) + " "
    return (
        line + " ".join(rng.choices(words, k=rng.randint(0, _MAX_CONTEXT_WORDS))),
        spans,
    )


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 3_000, seed: int = 0
) -> list[Example]:
    """Generate ``num_examples`` annotated lines, using short passages from at most that many documents as context."""
    text = text_or_empty()
    sample_key = xxhash64(text, lit(seed))
    start = (
        pmod(sample_key, greatest(length(text) - _PASSAGE_CHARS, lit(1))).cast("int")
        + 1
    )
    passages_df = docs.select(
        sample_key.alias("draw"),
        substring(text, start, _PASSAGE_CHARS).alias("passage"),
    )
    passages = [
        row["passage"] for row in bottom_k_sample(passages_df, num_examples).collect()
    ] or [""]
    rng = random.Random(seed)
    return [
        inject_synthetic_pii(rng.choice(passages), rng) for _ in range(num_examples)
    ]
