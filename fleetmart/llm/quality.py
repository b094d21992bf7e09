"""Interpretable quality filtering rules learned from labelled documents."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, greatest, lit

from fleetmart.llm.batches import as_numpy, utf8_bytes, with_text_columns
from fleetmart.llm.decision_list import DecisionList, learn_decision_list
from fleetmart.llm.words import GOLDEN_RATIO_64, Words
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_upper_words",
    "n_plain_words",
    "n_sentence_ends",
)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text. All are 0 for null or blank texts.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only non-blank
    lines are counted, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts words in a 5-gram that occurs more than once in the text, ``n_echo_words`` words equal to
    the previous word, and ``n_plain_words`` alphabetic words. Other columns pass through.
    """
    return with_text_columns(
        docs,
        text,
        _compute_text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )


def quality_features() -> dict[str, Column]:
    """Return the features available to rules: word count and length-normalized ratios."""

    def safe_ratio(denominator: str, numerator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "words": col("n_words"),
        "mean_word_length": safe_ratio("n_words", "word_chars"),
        "symbols_per_word": safe_ratio("n_words", "n_symbols"),
        "duplicate_line_share": safe_ratio("n_lines", "n_dup_lines"),
        "repeat_word_share": safe_ratio("n_words", "n_repeat_words"),
        "words_per_line": safe_ratio("n_lines", "n_words"),
        "echo_word_share": safe_ratio("n_words", "n_echo_words"),
        "upper_word_share": safe_ratio("n_words", "n_upper_words"),
        "plain_word_share": safe_ratio("n_words", "n_plain_words"),
        "sentence_end_share": safe_ratio("n_words", "n_sentence_ends"),
    }


def learn_quality_rules(
    stats_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 50_000,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> DecisionList:
    """Learn which documents to keep from at most ``sample_rows`` documents with a 0/1 label.

    ``stats_df`` must have the ``STATISTICS`` columns. Null ids and labels are ignored. Multiple
    labels for a document are resolved by majority vote, with ties counted as good. With no labels,
    the decision list keeps every document.
    """
    majority_labels_df = labels_df.groupBy(labels_df[id_column].alias("id")).agg(
        (avg(labels_df[label_column].cast("int")) >= 0.5).alias("good")
    )
    examples_df = stats_df.select(stats_df[id_column].alias("id"), *STATISTICS)
    labelled_df = lookup_join(examples_df, stage(majority_labels_df), "id")
    return learn_decision_list(
        labelled_df, quality_features(), col("good"), sample_rows
    )


def apply_quality_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the learned ``rule`` that matches the document, if any.

    Regardless of the learned rules, a document fails if it has under 10 words (including null text)
    or over 20% of its words are in repeated 5-grams. All rows are preserved, including duplicates.
    """
    word_count = col("n_words")
    features = quality_features()
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.verdict(features),
            "rule": rules.reason(features),
        }
    )


def _compute_text_statistics(texts: pa.Array) -> dict:
    words = Words.of(texts)
    vocabulary = words.vocabulary

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.total(as_numpy(vocab_values)[words.codes])

    data, bounds = utf8_bytes(texts)
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    equals_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, bounds)),
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_echo_words": words.total(equals_previous),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_plain_words": sum_per_text(pc.utf8_is_alpha(vocabulary)),
        "n_sentence_ends": sum_per_text(
            pc.not_equal(pc.ascii_rtrim(vocabulary, ".?!"), vocabulary)
        ),
        **_line_counts(texts),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    hashes, window_starts = words.windows(REPEAT_WINDOW)
    window_keys = hashes + words.rows[window_starts].view(np.uint64) * GOLDEN_RATIO_64
    repeated_starts = window_starts[pd.Index(window_keys).duplicated(keep=False)]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _line_counts(texts: pa.Array) -> dict:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = as_numpy(pc.binary_length(pc.ascii_trim_whitespace(lines))) > 0
    rows = as_numpy(lines_by_text.value_parent_indices()).astype(np.int64)[has_word]
    codes = as_numpy(lines.dictionary_encode().indices)[has_word]
    is_duplicate = pd.Index(rows * len(lines) + codes).duplicated()
    return {
        "n_lines": np.bincount(rows, minlength=len(texts)),
        "n_dup_lines": np.bincount(rows[is_duplicate], minlength=len(texts)),
    }
