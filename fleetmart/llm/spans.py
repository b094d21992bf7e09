"""Text spans detected by the scanners, with helpers to sort, summarise and redact them."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    sha2,
    size,
    transform,
)

from fleetmart.llm.batches import as_numpy, sanitize_utf8

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, origin: string>>"
)
ORIGIN_PATTERN = "pattern"


class Span(NamedTuple):
    """A code point range ``[start, end)`` and the detector that produced it."""

    kind: str
    start: int
    end: int
    origin: str = ORIGIN_PATTERN


def sort_spans(spans: list[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the order of ``kinds``, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def scan_with_prefilter(
    texts: pa.Array, prefilter: str, scan: Callable[[str], list]
) -> list[list]:
    """Scan only texts matching ``prefilter``, a regex that must match every text with a finding."""
    results = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(as_numpy(pc.match_substring_regex(texts, prefilter))):
        results[row] = scan(texts[row].as_py())
    return results


def span_report(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return columns for comparing scans without exposing the matched text.

    ``spans`` lists every span as ``kind:start:end``. ``n_<kind>`` counts the pattern-matched
    spans, and ``base_sha256`` is the digest of their serialised list.
    """

    def format_spans(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter(spans, lambda span: span.origin == ORIGIN_PATTERN)
    return [
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``, merging overlaps. Spans must be sorted."""

    def redact_row(row_text: str | None, row_spans: list[dict] | None) -> str | None:
        if not (row_text and row_spans):
            return row_text
        parts, cursor = [], 0
        for span in row_spans:
            if span["start"] >= cursor:
                parts += [row_text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, row_text[cursor:]])

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_row, texts.to_pylist(), batch_spans.to_pylist()), pa.string()
        )

    return redact_batch(sanitize_utf8(text), spans)
