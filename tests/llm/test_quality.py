"""Test text statistics against a Python reference and learned rules on held-out data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from fleetmart.llm import jobs, quality
from fleetmart.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    make_texts_df,
    add_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows


def counted(text: str | None) -> tuple:
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def fit_decision_list(spark, rows: list, **kwargs) -> DecisionList:
    train_df = spark.createDataFrame(
        rows, "x double, y double, z double, label boolean"
    )
    features = {name: col(name) for name in "xyz"}
    return learn_decision_list(train_df, features, col("label"), **kwargs)


def test_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "a",
        "é🙂",
        "#",
        "\xa0",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\v",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        "a a a a a",
        generate_text(rng, 150_000) * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    stats_df = quality.with_statistics(
        add_conflicting_columns(make_texts_df(spark, texts))
    )
    actual = sorted(
        quality.apply_quality_rules(stats_df, DecisionList((), True)).collect()
    )
    columns = (*quality.STATISTICS[:5], "base_failed")
    assert [tuple(row[name] for name in columns) for row in actual] == list(
        map(counted, texts)
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert_conflicting_columns_preserved(actual)


def test_learns_decision_list_despite_label_noise(spark):
    def true_label(x: float, y: float, z: float) -> bool:
        return not (x > 0.8 or (y <= 0.3 and z > 0.5))

    rng = random.Random(0)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(8000)]
    rows = [
        (*point, true_label(*point) != (rng.random() < 0.05)) for point in points[:6000]
    ]
    rows += [(None, 0.0, 0.0, False), (0.0, 0.0, 0.0, None)]
    rules = fit_decision_list(spark, rows, sample_rows=5000)
    assert rules.default and 2 <= len(rules.rules) <= 5

    holdout_df = spark.createDataFrame(
        [(*p, true_label(*p)) for p in points[6000:]], [*"xyz", "good"]
    )
    prediction = rules.verdict({name: col(name) for name in "xyz"})
    assert holdout_df.filter(prediction == col("good")).count() > 0.98 * 2000


@pytest.mark.parametrize(
    ("labels", "default"), [([], True), ([False] * 3, False), ([True, False], True)]
)
def test_uninformative_training_data_yields_only_default_label(spark, labels, default):
    rows = [(1.0, 1.0, 1.0, label) for label in labels]
    assert fit_decision_list(spark, rows) == DecisionList((), default)


def test_first_matching_rule_takes_precedence(spark):
    first = (Condition("x", True, 5),)
    second = (Condition("x", True, 1), Condition("x", False, 9))
    rules = DecisionList((Rule(first, True), Rule(second, False)), True)
    df = spark.createDataFrame([[7], [5], [1], [None]], "x int")
    features = {"x": col("x")}
    assert_same_rows(
        df.select("x", rules.verdict(features), rules.reason(features)),
        [
            (7, True, "x > 5"),
            (5, False, "x > 1 AND x <= 9"),
            (1, True, None),
            (None, True, None),
        ],
    )


def test_empty_tables(spark):
    stats_df = quality.with_statistics(make_texts_df(spark, []))
    label_rows = [(1, 0), (1, 1), (None, 0), (2, None)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    rules = quality.learn_quality_rules(stats_df, labels_df)
    assert quality.apply_quality_rules(stats_df, rules).isEmpty()


def test_learned_rules_generalize_to_holdout_set(spark, sample_dir):
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels")
    stats_df = quality.with_statistics(jobs.read_corpus_table(spark, sample_dir))
    rules = quality.learn_quality_rules(stats_df, labels_df.filter("doc_id % 2 = 0"))
    holdout_df = stats_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    is_correct = rules.verdict(quality.quality_features()) == (col("quality") == 1)
    assert holdout_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.94


def test_quality_job_matches_reference_statistics_and_labels(spark, sample_dir):
    actual = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    expected = {
        doc["doc_id"]: counted(doc["text"]) for doc in read_sample_rows(sample_dir)
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == expected
    labeled_rows = [
        (actual[record["doc_id"]], record["quality"])
        for record in read_sample_rows(sample_dir, "labels")
    ]
    assert sum(
        row.kept != label for row, label in labeled_rows if not row.base_failed
    ) < 0.02 * len(labeled_rows)
