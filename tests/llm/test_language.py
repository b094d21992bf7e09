"""Test language identification accuracy on held-out text. The two toy languages are synthetic."""

import random
import zlib

import pytest

from fleetmart.llm import jobs
from fleetmart.llm.language import fit_language_model
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    make_texts_df,
    add_conflicting_columns,
)

LATIN_TO_GREEK = str.maketrans("tarimokensulvd", "ταριμοκενσυλβδ")


def fit_model(spark, rows: list, **kwargs):
    return fit_language_model(
        spark.createDataFrame(rows, "lang string, text string"), **kwargs
    )


def identify_languages(spark, model, texts: list) -> list:
    return sorted(
        model.identify(add_conflicting_columns(make_texts_df(spark, texts))).collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, rng.randint(3, 80), lang))
        for lang in ("aa", "bb") * 150
    ]
    rows += [
        ("aa", generate_text(rng, 40).translate(LATIN_TO_GREEK)) for _ in range(100)
    ]
    mislabelled_rows = [("bb", generate_text(rng, 40)) for _ in range(20)]
    uninformative_rows = [
        (None, "no label"),
        ("cc", None),
        ("cc", "12 34"),
        *[rows[0]] * 50,
    ]
    return fit_model(spark, rows + mislabelled_rows + uninformative_rows)


def test_identifies_unseen_texts_across_lengths_and_scripts(spark, model):
    rng = random.Random(1)
    sizes = (2, 9, 40, 90_000)
    examples = [
        (lang, generate_text(rng, size, lang))
        for lang in ("aa", "bb")
        for size in sizes
    ]
    examples += [
        ("aa", generate_text(rng, 30).translate(LATIN_TO_GREEK).upper()),
        examples[0],
    ]
    predictions = identify_languages(spark, model, [text for _, text in examples])
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in examples]
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)
    assert set(model.languages) == {"aa", "bb"} and len(model.centroids) > 2
    assert_conflicting_columns_preserved(predictions)


def test_unknown_languages_are_rejected_but_report_nearest_match(spark, model):
    texts = [
        "Это выдуманный текст на совсем другом языке",
        "これは別の言語で書かれた文です",
    ]
    assert all(
        row.rejected and row.lang_pred != "und"
        for row in identify_languages(spark, model, texts)
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(spark, model, [None, "", " \n", "12 + 3 = ½ 🙂\0"])
    assert {(row.lang_pred, row.score, row.rejected) for row in predictions} == {
        ("und", 0.0, True)
    }
    assert identify_languages(spark, model, []) == []


def test_model_without_training_data_predicts_undetermined(spark):
    (row,) = identify_languages(spark, fit_model(spark, []), ["some text"])
    assert (row.lang_pred, row.rejected) == ("und", True)


def test_breaks_ties_by_language_name(spark):
    (row,) = identify_languages(
        spark, fit_model(spark, [("y", "same"), ("x", "same")]), ["same"]
    )
    assert (row.lang_pred, row.score) == ("x", pytest.approx(1))


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir)}
    predictions = jobs.language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    correct = [
        row
        for row in held_out
        if row.lang_pred == labels[row.doc_id] and not row.rejected
    ]
    assert len(correct) > 0.98 * len(held_out)
