"""Detect and mask personally identifiable information (PII).

Rules detect well-formed email addresses, IP addresses, card numbers and international phone
numbers. A semi-Markov conditional random field adds entities that need context or have no fixed
format: spelled-out addresses, local phone numbers, adjacent numbers, social security numbers,
street addresses, names with titles and credentials. Both run in a single pass with no shuffle.
"""

from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.llm.batches import map_texts
from stormledger.llm.pii_examples import generate_synthetic_examples
from stormledger.llm.pii_rules import RULES, Span, find_rule_spans
from stormledger.llm.segments import ANCHOR_PATTERN
from stormledger.llm.span_model import SpanModel

SYNTHETIC_EXAMPLE_COUNT = 3000

_SPAN_TYPE = "struct<kind: string, start: bigint, end: bigint, by_rule: boolean>"
_ARROW_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)


@cache
def default_model() -> SpanModel:
    """Train a model deterministically on ``SYNTHETIC_EXAMPLE_COUNT`` synthetic sentences."""
    return SpanModel.train(generate_synthetic_examples(SYNTHETIC_EXAMPLE_COUNT))


def fit_model(labelled_df: DataFrame, sample_size: int = 5000) -> SpanModel:
    """Train on a hash-based sample of at most ``sample_size`` rows of ``text`` and ``spans``.

    Spans are structs of ``kind``, ``start`` and ``end``. Null texts and spans count as empty.
    """
    shuffled_df = labelled_df.select("text", "spans").orderBy(
        F.xxhash64("text", "spans")
    )
    return SpanModel.train(
        [
            (
                text or "",
                [Span(span.kind, span.start, span.end) for span in spans or []],
            )
            for text, spans in shuffled_df.limit(sample_size).collect()
        ]
    )


def detect_pii(
    documents: DataFrame, model: SpanModel | None = None, text: str = "text"
) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start``, exclusive ``end`` and ``by_rule`` of each match.

    Offsets are in code points. Spans are sorted by kind (rule kinds first, then the others by name)
    and start. All rule spans are kept, even where different kinds overlap. Model spans are added
    unless they are fully covered by rule spans.

    A null or empty text has no spans, and texts are never truncated. Rows are processed
    independently, so duplicates are preserved and empty input returns no rows.
    """
    model = model or default_model()

    def detect(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for index, candidate_text in _filter_candidate_texts(texts):
            spans_by_row[index] = _find_all_spans(candidate_text, model)
        return pa.array(spans_by_row, pa.list_(_ARROW_SPAN_TYPE))

    return documents.withColumn(
        "pii_spans", map_texts(text, lambda: detect, f"array<{_SPAN_TYPE}>")
    )


def mask_pii(
    documents: DataFrame, model: SpanModel | None = None, text: str = "text"
) -> DataFrame:
    """Replace each ``detect_pii`` span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Nulls and texts without PII are unchanged.
    """
    model = model or default_model()

    def mask(texts: pa.Array) -> pa.Array:
        masked_texts = [None] * len(texts)
        for index, candidate_text in _filter_candidate_texts(texts):
            if spans := _find_all_spans(candidate_text, model):
                masked_texts[index] = _mask_spans(candidate_text, spans)
        return pa.array(masked_texts, pa.string())

    return documents.withColumn(
        text, F.coalesce(map_texts(text, lambda: mask, "string"), text)
    )


def _filter_candidate_texts(texts: pa.Array) -> zip:
    """Return (row index, text) pairs for the texts that a rule or the model could match."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, ANCHOR_PATTERN))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _find_all_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    spans, is_covered = [], bytearray(len(text))
    for kind, start, end in find_rule_spans(text):
        spans.append((kind, start, end, True))
        is_covered[start:end] = b"\1" * (end - start)
    spans += [
        (*span, False)
        for span in model.find(text)
        if 0 in is_covered[span.start : span.end]
    ]
    kinds = [*RULES, *model.kinds]
    return sorted(spans, key=lambda span: (kinds.index(span[0]), span))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
