"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmart.llm import jaccard_join, jobs
from fleetmart.llm.jaccard_join import drop_near_duplicates, similarity_classes
from fleetmart.llm.partenum import PartEnum
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    brute_force_classes,
    generate_text,
    read_sample_rows,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(tokens)


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-threshold clusters and edit chains, texts sharing a passage, and edge cases."""
    rng = random.Random(3)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "One\ttwo ",
        "É",
        "é",
        "a " * 7,
    ]
    for length in (12, 40, 90, 200):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, length // 10 + 1))
            for _ in range(45)
        ]
        for _ in range(15):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = generate_text(rng, 80)
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(40)]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        apply_random_edits(rng, long_text, 3000),
        *[texts[20]] * 30,
    ]
    rng.shuffle(texts)
    return texts


@given(
    st.sampled_from(["1", "9/10", "4/5", "1/2", "1/4"]),
    st.integers(2, 5),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
@settings(max_examples=400, deadline=None)
def test_sets_at_threshold_share_a_signature(
    threshold, num_parts, num_shared, split_ratio, seed
):
    num_differences = int(num_shared / Fraction(threshold)) - num_shared
    features = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + num_differences, np.uint64
    )
    num_left_only = round(split_ratio * num_differences)
    left = features[: num_left_only + num_shared]
    right = features[num_left_only:]
    signatures, counts = PartEnum(Fraction(threshold), num_parts).signatures(
        np.concatenate([left, right]), np.array([len(left), len(right)])
    )
    assert set(signatures[: counts[0]]) & set(signatures[counts[0] :])


def test_unrelated_sets_share_no_signature():
    features = np.random.default_rng(0).integers(0, 2**64, 500 * 300, np.uint64)
    signatures, _ = PartEnum(Fraction(4, 5)).signatures(features, np.full(500, 300))
    assert len(set(signatures)) == len(signatures)


def test_similarity_classes_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    actual_df = similarity_classes(make_texts_df(spark, texts), 0.9, 3)
    assert_same_rows(actual_df, brute_force_classes(list(enumerate(texts)), "0.9", 3))


def test_salting_and_small_tiles_preserve_classes(spark, as_if_huge):
    texts = make_near_duplicate_texts()
    with patch.object(jaccard_join, "TILE_SETS", 8):
        actual_df = similarity_classes(make_texts_df(spark, texts))
    assert_same_rows(actual_df, brute_force_classes(list(enumerate(texts)), "0.8", 5))


def test_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "k l m n o p q r",
        "k l m n o p q r s",
    ]
    actual_df = similarity_classes(make_texts_df(spark, texts), 0.9, 1)
    assert_same_rows(actual_df, [(0, 9, 0), (1, 10, 0), (2, 8, 2), (3, 9, 3)])


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    rng = random.Random(5)
    a, b, c = (generate_text(rng, 60) for _ in range(3))
    expected = [(1, a), (1, b), (None, c), (7, None), (7, None), (8, "")]
    rows = [*expected, (1, a), (2, a + " more"), (None, b), (None, c)]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    actual = drop_near_duplicates(docs_df).collect()
    assert_same_rows([row[:2] for row in actual], expected)
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(make_texts_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_parameters(spark, wrong):
    with pytest.raises(ValueError):
        similarity_classes(make_texts_df(spark, []), **wrong)


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    expected = brute_force_classes(rows, "0.9", 3)
    assert_same_rows(jobs.near_duplicate_classes(spark, sample_dir), expected)
