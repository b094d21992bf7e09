"""Synthetic document generators and reference implementations for operator tests."""

import random
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "draw",
    "count",
    "node",
    "lines",
    "capture",
    "cutoff",
    "_salt",
    "a.b",
)

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": "ta ri mo ken su la vi do".split(),
    "bb": "schü pf ärg ung ocht wex zy".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each list index as the doc_id."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def shingles(text: str | None, shingle_size: int) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def brute_force_classes(
    rows: list[tuple], threshold: str, shingle_size: int
) -> list[tuple]:
    """Cluster (id, text) rows by all-pairs Jaccard similarity.

    Return each row's ID, shingle count and the minimum ID in its connected component.
    """
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    min_similarity = Fraction(threshold)
    labels = list(range(len(rows)))
    for j, b in enumerate(shingle_sets):
        for i, a in enumerate(shingle_sets[:j]):
            if not a.isdisjoint(b) and len(a & b) >= min_similarity * len(a | b):
                old_label, new_label = labels[j], labels[i]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingle_set), min(ids_by_label[label], default=None))
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]
