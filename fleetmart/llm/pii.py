"""PII detection with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect structured PII. The CRF adds context-dependent entities, such as a name after a
title or a local phone number. It propagates the label to other mentions of the same name or number
in the text, regardless of distance and even if they have no context cue.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from fleetmart.llm.batches import sanitize_utf8, run_start_mask, with_text_columns
from fleetmart.llm.frames import bounded_sample, deterministic_uniform
from fleetmart.llm.pii_patterns import PREFILTER_PATTERN, PATTERN_KINDS, match_patterns
from fleetmart.llm.pii_tokens import TokenGraph
from fleetmart.llm.skip_chain import SkipChainCrf
from fleetmart.llm.spans import (
    ORIGIN_PATTERN,
    SPANS_SCHEMA,
    Span,
    sort_spans,
    scan_with_prefilter,
)

ORIGIN_MODEL = "model"


@dataclass(frozen=True)
class PersonalDataTagger:
    """PII tagger backed by a trained CRF. Label 0 is non-PII; the rest map to ``kinds``."""

    kinds: tuple[str, ...]
    field: SkipChainCrf

    @classmethod
    def fit(
        cls, examples: DataFrame, sample_texts: int = 2000, max_characters: int = 10_000
    ) -> "PersonalDataTagger":
        """Train on at most ``sample_texts`` examples of at most ``max_characters`` each.

        Each example has a ``text`` and ground-truth ``spans`` with ``kind``, ``start`` and ``end``.
        Null texts and incomplete spans are ignored. With no examples, the CRF predicts no spans.
        """
        sanitized_df = examples.select(
            sanitize_utf8(examples["text"]).alias("text"), "spans"
        )
        eligible_df = sanitized_df.filter(length("text") <= max_characters)
        sample = bounded_sample(
            eligible_df, sample_texts, deterministic_uniform("text", "spans")
        ).toArrow()
        texts = sample["text"].combine_chunks().cast(pa.string())
        gold_spans = [
            [
                Span(span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            ]
            for spans in sample["spans"].to_pylist()
        ]
        gold_spans = [
            [span for span in spans if None not in span] for spans in gold_spans
        ]
        extra_kinds = {span.kind for spans in gold_spans for span in spans} - set(
            PATTERN_KINDS
        )
        kinds = (*PATTERN_KINDS, *sorted(extra_kinds))
        graph = TokenGraph.of(
            texts, scan_with_prefilter(texts, PREFILTER_PATTERN, match_patterns)
        )
        gold_labels = graph.labels(gold_spans, kinds)
        return cls(
            kinds,
            SkipChainCrf.fit(graph.features, graph.edges, gold_labels, len(kinds) + 1),
        )

    def scan(
        self, docs: DataFrame, confidence: float = 0.7, text: str = "text"
    ) -> DataFrame:
        """Add a ``spans`` column with the PII in each full text, sorted by start and then kind.

        All pattern matches are included, with ``origin`` set to ``pattern``. The CRF adds ``model``
        spans for runs of other tokens whose mean label probability is at least ``confidence``.
        Null or empty texts have no spans. All rows and other columns are preserved, and no shuffle
        is needed. Each text is tagged independently.
        """
        return with_text_columns(
            docs, text, lambda texts: self._tag(texts, confidence), SPANS_SCHEMA
        )

    def _tag(self, texts: pa.Array, confidence: float) -> dict:
        matches = scan_with_prefilter(texts, PREFILTER_PATTERN, match_patterns)
        spans_by_row = [
            [span for span in spans if span.origin == ORIGIN_PATTERN]
            for spans in matches
        ]
        graph = TokenGraph.of(texts, matches)
        labels, probabilities = self.field.decode(graph.features, graph.edges)
        labels[graph.labels(spans_by_row, self.kinds) > 0] = 0
        bounds = np.append(
            np.flatnonzero(run_start_mask(labels) | ~graph.continues), len(labels)
        )
        for run in np.flatnonzero(labels[bounds[:-1]]):
            run_start, run_end = bounds[run : run + 2]
            if probabilities[run_start:run_end].mean() >= confidence:
                start = int(graph.starts[run_start])
                end = int(graph.ends[run_end - 1])
                start -= bool(graph.in_brackets[run_start] and run_end - run_start > 1)
                kind = self.kinds[labels[run_start] - 1]
                spans_by_row[graph.rows[run_start]].append(
                    Span(kind, start, end, ORIGIN_MODEL)
                )
        return {"spans": [sort_spans(spans, self.kinds) for spans in spans_by_row]}
