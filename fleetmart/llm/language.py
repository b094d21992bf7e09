"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language, so different scripts, registers and noise can form
separate clusters. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if that similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, percentile, row_number

from fleetmart.llm.batches import (
    as_numpy,
    iter_text_chunks,
    sanitize_utf8,
    with_text_columns,
)
from fleetmart.llm.frames import deterministic_uniform
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import stage

UNDETERMINED = "und"

_HASH_BITS = 14
_NUM_FEATURES = 2**_HASH_BITS
_MAX_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_CHUNK = 64
_TEXTS_PER_CENTROID = 25
_KMEANS_ITERATIONS = 10
_LENGTH_BUCKETS = np.arange(32)


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids, each with a language and a rejection radius per log2 letter-count bucket."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its cosine similarity ``score`` in [0, 1] and a ``rejected`` flag.

        Each text is classified as a whole. Rejected texts still report their nearest language, and
        ties are broken by language name. Texts that are null or have no letters are labelled
        ``und`` with score 0 and rejected, as are all texts if the training set was empty. Other
        columns pass through.
        """
        schema = "lang_pred string, score double, rejected boolean"
        return with_text_columns(docs, text, self._judge, schema, _TEXTS_PER_CHUNK)

    def _judge(self, texts: pa.Array) -> dict:
        frequencies, letter_counts = _term_frequencies(texts)
        is_scorable = (letter_counts > 0) & (len(self.centroids) > 0)
        nearest = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        radius = np.zeros(len(texts))
        length_bucket = np.log2(np.maximum(letter_counts, 1)).astype(int)
        if is_scorable.any():
            similarities = (
                _l2_normalize(frequencies[is_scorable] * self.idf) @ self.centroids.T
            )
            nearest[is_scorable], score[is_scorable] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1)
            radius[is_scorable] = self.radii[
                nearest[is_scorable], length_bucket[is_scorable]
            ]
        return {
            "centroid": nearest,
            "length_class": length_bucket,
            "lang_pred": np.append(self.languages, UNDETERMINED)[nearest],
            "score": score.clip(0, 1),
            "rejected": 1 - score > radius,
        }


def fit_language_model(
    docs: DataFrame,
    centroids: int = 4,
    texts_per_language: int = 1000,
    min_similarity_ratio: float = 0.5,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit up to ``centroids`` per language on at most ``texts_per_language`` distinct texts.

    Rows with no label or no letters are ignored. Short texts have low similarity to every
    centroid, so rejection radii depend on length: a text is rejected if its cosine similarity is
    below ``min_similarity_ratio`` times the 25th percentile for training texts of the same
    language and length bucket.
    """
    labelled = docs.select(
        docs[label].cast("string").alias("lang"),
        sanitize_utf8(docs[text]).alias("text"),
    )
    sample = stage(
        _sample_per_language(labelled.dropna(subset="lang"), texts_per_language)
    )
    idf = _inverse_document_frequencies(sample)

    def fit_centroids(group: pa.Table) -> pa.Table:
        frequencies, _ = _term_frequencies(group.sort_by("draw")["text"])
        frequencies *= idf
        lang_centroids = _spherical_k_means(_l2_normalize(frequencies), centroids)
        languages = [group["lang"][0].as_py()] * len(lang_centroids)
        indices = np.arange(len(lang_centroids))
        return pa.table(
            {"lang": languages, "place": indices, "centroid": list(lang_centroids)}
        )

    centroid_table = (
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, place long, centroid array<float>")
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    vectors = as_numpy(centroid_table["centroid"].combine_chunks().flatten()).reshape(
        -1, _NUM_FEATURES
    )
    languages = np.array(centroid_table["lang"].to_pylist(), object)
    max_radii = np.ones((len(vectors), len(_LENGTH_BUCKETS)))
    return _calibrate_model(
        LanguageModel(idf, vectors, languages, max_radii), sample, min_similarity_ratio
    )


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample distinct texts per language by lowest hash, dropping most rows before the shuffle."""
    counts = stage(labelled.groupBy("lang").count())
    candidates = lookup_join(labelled, counts, "lang").withColumn(
        "draw", deterministic_uniform("text")
    )
    return (
        candidates.filter(col("draw") * col("count") < 2 * sample_size)
        .filter(col("text").rlike(r"\p{L}"))
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= sample_size)
        .select("lang", "draw", "text")
    )


def _inverse_document_frequencies(sample: DataFrame) -> np.ndarray:
    def count_docs_per_feature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"], rows=_TEXTS_PER_CHUNK):
                totals += np.count_nonzero(_term_frequencies(texts)[0], axis=0)
        yield pa.record_batch(
            {"slot": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = sample.select("text").mapInArrow(
        count_docs_per_feature, "slot long, texts long"
    )
    feature_indices, doc_counts = (
        partial_counts.groupBy("slot").sum("texts").toArrow().columns
    )
    frequencies = np.zeros(_NUM_FEATURES)
    frequencies[feature_indices.to_numpy()] = doc_counts.to_numpy()
    return (1 + np.log((1 + sample.count()) / (1 + frequencies))).astype(np.float32)


def _calibrate_model(
    model: LanguageModel, sample: DataFrame, min_similarity_ratio: float
) -> LanguageModel:
    """Calibrate the rejection radii and prune centroids caused by mislabelled texts.

    A centroid is pruned unless most texts assigned to it have its language. Each language always
    keeps its highest-purity centroid.
    """
    schema = "centroid long, length_class long, lang_pred string, score double"
    predictions = with_text_columns(
        sample, "text", model._judge, schema, _TEXTS_PER_CHUNK
    )
    predictions = stage(
        predictions.withColumn("right", col("lang") == col("lang_pred")).drop("text")
    )
    purity = np.zeros(len(model.centroids))
    for centroid, precision in (
        predictions.groupBy("centroid").agg(expr("avg(int(right))")).collect()
    ):
        if centroid >= 0:
            purity[centroid] = precision
    baseline_scores = {language: {-1: 0.0} for language in model.languages}
    by_length = predictions.filter("right").groupBy("lang", "length_class")
    quartiles = by_length.agg(percentile("score", 0.25)).collect()
    for language, length_bucket, score in sorted(quartiles):
        baseline_scores[language][length_bucket] = score

    radii = model.radii.copy()
    keep_mask = purity > 0.5
    for language, scores in baseline_scores.items():
        lang_mask = model.languages == language
        baseline_curve = np.interp(_LENGTH_BUCKETS, list(scores), list(scores.values()))
        radii[lang_mask] = 1 - min_similarity_ratio * baseline_curve
        keep_mask |= lang_mask & (purity == purity[lang_mask].max())
    return replace(
        model,
        centroids=model.centroids[keep_mask],
        languages=model.languages[keep_mask],
        radii=radii[keep_mask],
    )


def _term_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's square-root-scaled counts of hashed n-grams, and its letter count.

    Texts are lowercased, and each run of non-letter characters is collapsed to one space.
    """
    frequencies = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    letter_counts = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        is_letter = np.char.isalpha(code_points.view("<U1"))
        letter_counts[row] = np.count_nonzero(is_letter)
        keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
        code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_SIZE):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER
            )
        feature_indices = np.concatenate(ngram_hashes) >> np.uint32(32 - _HASH_BITS)
        frequencies[row] = np.bincount(feature_indices, minlength=_NUM_FEATURES)
    return np.sqrt(frequencies, out=frequencies), letter_counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in place. Rows must be non-zero."""
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors


def _spherical_k_means(vectors: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit unit centroids to pre-shuffled unit vectors, using fewer centroids for small inputs."""
    centroids = vectors[
        : max(1, min(max_centroids, len(vectors) // _TEXTS_PER_CENTROID))
    ]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        membership = (nearest == np.unique(nearest)[:, None]).astype(np.float32)
        centroids = _l2_normalize(membership @ vectors)
    return centroids
