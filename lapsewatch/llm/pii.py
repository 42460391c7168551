"""Detect and redact PII: email and IP addresses, card, phone and account numbers, and secrets.

Candidates are generated, scored and selected within each partition, so no shuffle is needed.
``pii_candidates`` generates them, and ``pii_model`` trains the tree model that scores them.
"""

from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from lapsewatch.llm.arrays import records
from lapsewatch.llm.pii_candidates import (
    HINT_PATTERN,
    KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
)
from lapsewatch.llm.pii_model import PiiDetector
from lapsewatch.llm.texts import map_texts

_PII_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, strict: boolean, score: double>>, "
    "redacted string"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "strict": pa.bool_(),
        "score": pa.float64(),
    }
)
_CANDIDATES_PER_BATCH = 4096


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add the PII ``spans`` found in each row's ``text``, and the ``redacted`` text.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``score``. Spans
    are sorted by start, then kind. ``strict`` spans match a fixed pattern, score 1 and are always
    included. The detector adds its highest-scoring candidates that overlap no other span. Redaction
    replaces each span, or run of overlapping spans, with a placeholder such as ``[EMAIL]``.

    A null text has no spans and stays null. Rows are processed independently, so ids may be null
    or duplicated. Other columns are preserved unless an output column overwrites them.
    """
    detections = map_texts(docs, partial(_search, detector), _PII_RESULT_SCHEMA)
    return detections.withColumn("redacted", coalesce("redacted", "text"))


def _search(detector: PiiDetector, texts: pa.Array) -> pa.StructArray:
    # Leave unchanged texts null so that only redacted ones are sent back to the JVM.
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, HINT_PATTERN)
    ).to_pylist():
        text = texts[row_index].as_py()
        strict_spans = set(find_strict_spans(text))
        scores = dict.fromkeys(strict_spans, 1.0) | _select_spans(
            detector, text, strict_spans
        )
        sorted_spans = sorted(
            scores, key=lambda span: (span.start, KINDS.index(span.kind))
        )
        spans[row_index] = [
            (*span, span in strict_spans, scores[span]) for span in sorted_spans
        ]
        redacted[row_index] = _redact(text, sorted_spans) if sorted_spans else None
    return records(
        spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
        redacted=pa.array(redacted, pa.string()),
    )


def _select_spans(
    detector: PiiDetector, text: str, strict_spans: set[Span]
) -> dict[Span, float]:
    """Greedily select accepted candidates by score, skipping overlaps with strict or prior spans."""
    accepted, selected, covered = {}, {}, bytearray(len(text))
    for candidates in batched(find_candidate_spans(text), _CANDIDATES_PER_BATCH):
        accepted |= detector.accepted(text, candidates)
    for span in [
        *strict_spans,
        *sorted(accepted, key=lambda s: (-accepted[s], s.start - s.end, s)),
    ]:
        if span in strict_spans or not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
            if span not in strict_spans:
                selected[span] = accepted[span]
    return selected


def _redact(text: str, sorted_spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted_spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
