"""PII detection and redaction, combining regex patterns with a semi-Markov CRF.

The model detects what the patterns miss: national phone formats, obfuscated email addresses, adjacent numbers that run
together, social security numbers, credentials, and names that follow a title or an introduction.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length
from pyspark.sql.types import IntegralType

from boothplan.functions import ColumnOrName
from boothplan.llm.batches import sizes_to_offsets, chunk_texts, apply_text_udf
from boothplan.llm.pii_examples import generate_synthetic_examples
from boothplan.llm.pii_patterns import KINDS, find_pattern_spans
from boothplan.llm.pii_segments import TRIGGER_PATTERN
from boothplan.llm.semi_crf import SemiCrf

Finding = tuple[str, int, int, bool]

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_DECODE_CHUNK_BYTES = 128 << 10


def fit_pii_model(docs: DataFrame, num_examples: int = 3_000) -> SemiCrf:
    """Train on synthetic PII injected into text from ``docs``. With real annotations, use ``SemiCrf.fit`` instead."""
    return SemiCrf.fit(generate_synthetic_examples(docs, num_examples))


def _detect_in_batch(
    texts: pa.Array, model: SemiCrf, gated: bool
) -> dict[int, list[Finding]]:
    """Return sorted findings keyed by row index, omitting rows with none. A finding never spans multiple lines."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    rows = split_texts.value_parent_indices().to_numpy()
    positions = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = positions[:-1] - positions[split_texts.offsets.to_numpy()[rows]]
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, TRIGGER_PATTERN if gated else "")
    ).to_numpy()
    candidate_lines = lines.take(candidate_indices)
    findings_by_row = defaultdict(list)
    for chunk in chunk_texts(candidate_lines, _DECODE_CHUNK_BYTES):
        batch = candidate_lines[chunk].to_pylist()
        for line_index, line, model_spans in zip(
            candidate_indices[chunk], batch, model.decode(batch, gated)
        ):
            pattern_spans, covered = find_pattern_spans(line), np.zeros(len(line), bool)
            for _, start, end in pattern_spans:
                covered[start:end] = True
            extra_spans = [
                span for span in model_spans if not covered[span.start : span.end].all()
            ]
            offset = int(offsets[line_index])
            for i, (kind, start, end) in enumerate(pattern_spans + extra_spans):
                findings_by_row[int(rows[line_index])].append(
                    (kind, offset + start, offset + end, i < len(pattern_spans))
                )
    return {
        row: sorted(findings, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
        for row, findings in findings_by_row.items()
    }


def detect_pii(
    model: SemiCrf, text: ColumnOrName = "text", gated: bool = True
) -> Column:
    """Return findings sorted by start, then kind: ``kind``, ``start`` and ``end`` in code points, and ``by_pattern``.

    All pattern matches are included, and matches of different kinds may overlap. Model spans are added unless pattern
    matches already cover them fully. Null and empty texts have no findings, and runtime is linear in the text length.
    Findings depend only on the text, so duplicate rows get identical results. Empty input returns no findings.

    If ``gated``, the model only scores segments at a digit, an at sign or a cue word. Disable this for a model trained
    on entities without such triggers, such as bare names; ungated decoding is many times slower.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        findings_by_row = _detect_in_batch(texts, model, gated)
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_FINDING_ARROW_TYPE),
        )

    return apply_text_udf(detect_batch, FINDINGS_SCHEMA, text)


def _mask_findings(text: str, findings: Sequence[Finding]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in findings:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact(docs: DataFrame, model: SemiCrf, gated: bool = True) -> DataFrame:
    """Replace each finding with a placeholder like ``[EMAIL]``. Overlapping findings merge under the first one's kind.

    All rows and columns are preserved, and texts without findings, including nulls, are unchanged. If an integer
    ``n_chars`` column exists, it is recomputed for redacted texts. Empty input returns no rows.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _mask_findings(texts[row].as_py(), findings)
            for row, findings in _detect_in_batch(texts, model, gated).items()
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    redacted_text = apply_text_udf(redact_batch, "string", "text")
    updates = {"text": redacted_text}
    if "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, IntegralType
    ):
        updates["n_chars"] = length(redacted_text)
    return docs.withColumns(
        {name: coalesce(new_value, name) for name, new_value in updates.items()}
    )
