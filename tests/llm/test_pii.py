"""Test PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from fleetmart.llm import jobs
from fleetmart.llm.pii import PersonalDataTagger
from fleetmart.llm.pii_examples import generate_synthetic_examples
from fleetmart.llm.pii_patterns import PATTERN_KINDS
from fleetmart.llm.skip_chain import ADJACENT, REPEATED, Edges, SkipChainCrf
from fleetmart.llm.spans import SPANS_SCHEMA, span_report
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def reference_regex_scan(text: str | None) -> tuple:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card_number(match: str) -> bool:
        luhn_terms = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    counts = [sum(span[1] == kind for span in spans) for kind in range(4)]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def make_carrier_texts_df(spark, seed: int):
    rng = random.Random(seed)
    texts = [
        ". ".join(generate_text(rng, 9).capitalize() for _ in range(12))
        for _ in range(200)
    ]
    return make_texts_df(spark, [*texts, None])


def collect_model_spans(spark, tagger, *texts: str) -> list[list[tuple[str, str]]]:
    return [
        [(s.kind, row.text[s.start : s.end]) for s in row.spans if s.origin == "model"]
        for row in sorted(tagger.scan(make_texts_df(spark, list(texts))).collect())
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return PersonalDataTagger.fit(
        generate_synthetic_examples(make_carrier_texts_df(spark, seed=0))
    )


@pytest.mark.parametrize(("skip", "tolerance"), [((2, 4), 1e-5), ((0, 3), 0.02)])
def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph(skip, tolerance):
    rng = np.random.default_rng(0)
    crf = SkipChainCrf(
        np.arange(5), rng.normal(size=(3, 6)), rng.normal(0, 0.7, (3, 3, 3))
    )
    chain = Edges(ADJACENT, np.arange(3), np.arange(1, 4))
    edges = [chain, Edges(REPEATED, np.array(skip[:1]), np.array(skip[1:]))]
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        pairwise_score = sum(
            crf.potentials[kind, labels[a], labels[b]].sum() for kind, a, b in edges
        )
        exact[labels, np.arange(5)] += np.exp(
            crf.weights[labels, np.arange(1, 6)].sum() + pairwise_score
        )
    marginals = crf.marginals(np.arange(5)[None], edges)
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_labels_propagate_to_distant_mentions_only_within_document(spark, tagger):
    filler = generate_text(random.Random(1), 2000)
    uncued_text = (
        f"{filler} and Okafor left, so we thanked OKAFOR and 555.010.4477 rang in Paris"
    )
    cued_spans, uncued_spans = collect_model_spans(
        spark,
        tagger,
        f"é🙂 Dr. Okafor said call 555-010-4477 {uncued_text}",
        uncued_text,
    )
    assert cued_spans == [
        ("person", "Okafor"),
        ("phone", "555-010-4477"),
        ("person", "Okafor"),
        ("person", "OKAFOR"),
        ("phone", "555.010.4477"),
    ]
    assert uncued_spans == []


def test_repeated_word_without_cue_is_not_tagged_as_name(spark, tagger):
    assert collect_model_spans(spark, tagger, "we like Widget and " * 300) == [[]]


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    examples_df = generate_synthetic_examples(
        make_carrier_texts_df(spark, seed=1), examples=200
    )
    rows = tagger.scan(examples_df.withColumnRenamed("spans", "truth")).collect()
    true_spans, predicted_spans = (
        {(row.text, *span[:3]) for row in rows for span in row[name]}
        for name in ("truth", "spans")
    )
    assert len(true_spans & predicted_spans) > 0.93 * len(predicted_spans)
    assert len(true_spans & predicted_spans) > 0.85 * len(true_spans)


def test_patterns_match_reference_on_edge_case_texts(spark, tagger):
    rng = random.Random(2)
    fragments = [
        "a@b.c",
        "4111 1111 1111 1111",
        "1.2.",
        "255",
        "256",
        "+1 (555) ",
        *"@._- 0\né🙂A(",
    ]
    texts = [None, "", "'s", "’s ( )", "a@b.c_d@e.f@g.h", "0001.02.3.4", "0001.02.3.4"]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(2000)]
    scanned_df = tagger.scan(add_conflicting_columns(make_texts_df(spark, texts)))
    report_df = scanned_df.select(
        "doc_id", *span_report(scanned_df["spans"], PATTERN_KINDS)
    ).drop("spans")
    assert_same_rows(
        report_df, [(i, *reference_regex_scan(text)) for i, text in enumerate(texts)]
    )
    assert_conflicting_columns_preserved(scanned_df.take(3))


def test_detects_pii_after_long_character_runs(spark, tagger):
    texts = [f"{fragment * 1_000_000} x@y.org" for fragment in ("a", "7", "1.")]
    for row in tagger.scan(make_texts_df(spark, texts)).collect():
        assert row.spans[-1][:3] == ("email", len(row.text) - 7, len(row.text))


def test_reports_only_pattern_matches_without_valid_training_examples(spark):
    for rows in (
        [],
        [(None, None), ("Plain", None), ("Word", [None, ("person", None, 4, None)])],
    ):
        tagger = PersonalDataTagger.fit(
            spark.createDataFrame(rows, f"text string, {SPANS_SCHEMA}")
        )
        (row,) = tagger.scan(make_texts_df(spark, ["Dr. Okafor, a@b.org"])).collect()
        assert [span.kind for span in row.spans] == ["email"]


def test_fit_and_scan_handle_empty_corpus(spark):
    empty_df = make_texts_df(spark, [])
    assert (
        PersonalDataTagger.fit(generate_synthetic_examples(empty_df, 20))
        .scan(empty_df)
        .isEmpty()
    )


def test_job_reports_pattern_matches_with_few_false_positives(spark, sample_dir):
    expected = [
        (doc["doc_id"], *reference_regex_scan(doc["text"]))
        for doc in read_sample_rows(sample_dir)
    ]
    actual = jobs.personal_data_report(spark, sample_dir).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert sum(bool(row.spans) and not any(row[1:5]) for row in actual) <= 0.003 * len(
        actual
    )
