"""Test source mixing against reference implementations of budget redistribution and sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fleetmart.llm import jobs, mixing
from fleetmart.llm.frames import deterministic_uniform
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    add_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, source string, words long, grade double"


def run_mix_sources(spark, rows: list, weights: list | None = None, **kwargs):
    docs_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    weights_df = (
        mixing.cyclic_weights(docs_df, (1, 2, 3))
        if weights is None
        else spark.createDataFrame(weights, "source string, weight double")
    )
    return mixing.mix_sources(docs_df, weights_df, col("words"), col("grade"), **kwargs)


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_takes_full_epochs_then_lowest_sampling_keys(spark, as_if_huge):
    rng = random.Random(0)
    counts = {"hot": 300, "Z": 3, "a": 40, "ｚ": 12, "𝒜": 30, "": 25, None: 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, source, rng.randint(1, 50), rng.random())
        for i, source in enumerate(sources)
    ]
    actual = (
        run_mix_sources(spark, rows)
        .withColumn("lot", deterministic_uniform("doc_id", lit(0)))
        .collect()
    )
    assert_conflicting_columns_preserved(actual)

    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in counts
    }
    for source, target in compute_redistributed_targets(sizes).items():
        epochs, remaining = divmod(target, sizes[source])
        source_rows = [row for row in actual if row.source == source]
        for row in sorted(source_rows, key=lambda row: -math.log(row.lot) / row.grade):
            copies = epochs + (row.size / 2 < remaining)
            remaining -= row.size
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (row.copies, row.taken) == (copies, copies * row.size)


def test_sampling_is_quality_weighted_and_deterministic_per_seed(spark):
    rows = [(i, "only", 1, 0.9 if i % 2 else 0.1) for i in range(4000)]

    def sample_doc_ids(seed: int) -> set[int]:
        mixed_df = mixing.explode_copies(
            run_mix_sources(spark, rows, budget_share=0.1, seed=seed)
        )
        return {row.doc_id for row in mixed_df.collect()}

    baseline_ids = sample_doc_ids(1)
    assert (
        len(baseline_ids) == 400
        and 0.84 < sum(doc_id % 2 for doc_id in baseline_ids) / 400 < 0.94
    )
    rows.reverse()
    assert sample_doc_ids(1) == baseline_ids != sample_doc_ids(2)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 10, 0.5),
        (1, "a", 10, 0.5),
        (None, "a", 10, None),
        (2, "a", None, 1.0),
        (3, "a", -4, math.nan),
        (4, "unweighted", 20, 1.0),
        (5, "sizeless", 0, 1.0),
    ]
    weights = [
        ("a", 1.0),
        ("a", None),
        ("sizeless", 5.0),
        ("absent", 9.0),
        ("unweighted", 0.0),
    ]
    actual = Counter(
        run_mix_sources(spark, rows, weights)
        .select("doc_id", "target", "copies")
        .collect()
    )
    unique_rows = [
        (None, 50.0, 1),
        (2, 50.0, 0),
        (3, 50.0, 0),
        (4, 0.0, 0),
        (5, 0.0, 0),
    ]
    assert actual == Counter([(1, 50.0, 2)] * 2 + unique_rows)


def test_duplicate_rows_are_sampled_individually(spark, as_if_huge):
    duplicate_rows = [(7, "copies", 10, 0.5)] * 300 + [(None, None, 4, 0.5)] * 250
    rows = duplicate_rows + [(i, "plain", 10, 0.5) for i in range(100)]
    actual = run_mix_sources(
        spark, rows, [("copies", 1.0), (None, 1.5), ("plain", 1.5)]
    ).collect()
    assert_conflicting_columns_preserved(actual)
    # The 5,000-word budget splits into per-source targets of 1,250, 1,875 and 1,875.
    assert Counter((row.source, row.copies) for row in actual) == {
        ("copies", 0): 175,
        ("copies", 1): 125,
        (None, 1): 31,
        (None, 2): 219,
        ("plain", 1): 13,
        ("plain", 2): 87,
    }


def test_rows_with_null_ids_are_sampled_randomly(spark):
    rows = [(None, "only", 1, 0.5 + i / 10_000) for i in range(400)]
    sampled_rows = mixing.explode_copies(
        run_mix_sources(spark, rows, budget_share=0.5)
    ).collect()
    assert (
        len(sampled_rows) == 200
        and 70 < sum(row.grade < 0.52 for row in sampled_rows) < 130
    )


def test_empty_input_returns_no_rows(spark):
    assert run_mix_sources(spark, []).isEmpty()


def test_job_meets_each_target_within_half_a_document(spark, sample_dir):
    sizes = Counter()
    for doc in read_sample_rows(sample_dir):
        sizes[doc["source"]] += len(words(doc["text"]))
    actual = jobs.source_mix(spark, sample_dir).collect()
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in actual if row.source == source]
        assert (
            sum(row.size for row in source_rows)
            == source_rows[0].source_size
            == sizes[source]
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken <= 3 * row.size for row in actual)
