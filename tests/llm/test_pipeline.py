"""Test each corpus pipeline stage on a synthetic corpus with one test case per stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from fleetmart.sources.scratch import stage
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)

FOOTER = "tari moken sula vido"


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (i, f"{generate_text(rng, 60)}\n{FOOTER}", "aa", "big", 0) for i in range(120)
    ]
    rows += [
        (i, generate_text(rng, 60, "bb"), "bb", "small", None) for i in range(120, 150)
    ]
    return [
        *rows,
        rows[5],
        (200, rows[0][1].replace("\n", " extra\n"), "aa", "big", 0),
        (201, rows[120][1].upper().replace("Ü", "ü").replace("Ä", "ä"), None, "big", 0),
        (202, "Это выдуманный текст на совсем другом языке", None, "big", 0),
        (203, None, "aa", "big", None),
        (204, "12 34", "aa", "big", 5),
        (None, generate_text(rng, 400), None, None, None),
    ]


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    input_df = docs_df = add_conflicting_columns(
        spark.createDataFrame(make_corpus(), DOCUMENT_SCHEMA)
    )
    rows_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(transform(spark, docs_df, ""))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_language_id_drops_rejected_languages_and_labels_remaining_documents(results):
    languages = {row.doc_id: row.lang for row in results["language_id"]}
    assert set(languages) == {*range(150), 200, 201, None}
    assert (languages[201], languages[None]) == ("bb", "aa")


def test_line_dedup_removes_footer_without_dropping_documents(results):
    assert len(results["line_dedup"]) == len(results["language_id"])
    assert all(
        FOOTER not in r.text and r.n_chars == len(r.text) > 0
        for r in results["line_dedup"]
    )


def test_keeps_one_document_per_near_duplicate_cluster(results):
    assert Counter(row.doc_id for row in results["near_duplicates"]) == Counter(
        [*range(150), None]
    )


def test_source_mixing_resamples_to_target_weights(results):
    word_counts = Counter()
    for row in results["source_mixing"]:
        word_counts[row.source] += len(row.text.split())
    assert word_counts == pytest.approx(
        {"big": 2800, "small": 3 * 1800, None: 3 * 400}, abs=30
    )
    assert_conflicting_columns_preserved(results["source_mixing"])


def test_packing_includes_every_sampled_copy(results):
    packed_counts = Counter(
        segment.doc_id for segment in results["packing"] if segment.start == 0
    )
    assert packed_counts == Counter(row.doc_id for row in results["source_mixing"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
