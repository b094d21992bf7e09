"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fleetmart.llm import jobs, mixing
from fleetmart.llm.frames import nest_columns, unnest_columns
from fleetmart.llm.jaccard_join import drop_near_duplicates
from fleetmart.llm.language import fit_language_model
from fleetmart.llm.line_dedup import remove_site_boilerplate
from fleetmart.llm.packing import pack_documents
from fleetmart.sources.scratch import stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled documents and set ``lang`` to its prediction.

    Drops null texts, texts with no letters and unknown languages. With no labels, drops every row.
    """
    identified = fit_language_model(docs).identify(nest_columns(docs), text="row.text")
    return unnest_columns(identified.filter("NOT rejected"), lang=col("lang_pred"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``. No documents are dropped."""
    cleaned = remove_site_boilerplate(
        nest_columns(docs, text=docs["text"]), col("row.source")
    )
    return unnest_columns(
        cleaned, text=col("text"), n_chars=length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights.

    Each document appears up to three times with its original id. Those with no words are dropped.
    """
    text = col("row.text")
    mixed = mixing.mix_sources(
        nest_columns(docs, doc_id=docs["doc_id"], source=docs["source"]),
        mixing.cyclic_weights(docs, jobs.SOURCE_WEIGHT_CYCLE),
        size=mixing.word_count(text),
        quality=mixing.prose_quality(text),
    )
    return unnest_columns(mixing.explode_copies(mixed))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the ids into 1,024-token sequences."""
    return jobs.with_checksums(pack_documents(docs, jobs.default_tokenizer()))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
