"""Jobs that run the operators with production settings, given a SparkSession and a data folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fleetmart.llm import mixing, pii_patterns, quality, secret_scan
from fleetmart.llm.jaccard_join import similarity_classes
from fleetmart.llm.language import fit_language_model
from fleetmart.llm.line_dedup import remove_site_boilerplate
from fleetmart.llm.packing import pack_documents
from fleetmart.llm.permutation_index import PermutationIndex
from fleetmart.llm.pii import PersonalDataTagger
from fleetmart.llm.pii_examples import generate_synthetic_examples
from fleetmart.llm.spans import span_report
from fleetmart.llm.web import url_host, visible_text
from fleetmart.sources.scratch import stage

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""
    scanned_df = secret_scan.scan_secrets(read_corpus_table(spark, data_dir))
    return scanned_df.select(
        "doc_id", *span_report(scanned_df["spans"], secret_scan.PATTERN_KINDS)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and apply quality rules learned from the ``labels`` table."""
    docs = read_corpus_table(spark, data_dir)
    stats_df = stage(
        quality.with_statistics(docs).select("doc_id", *quality.STATISTICS)
    )
    rules = quality.learn_quality_rules(
        stats_df, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.apply_quality_rules(stats_df, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return PermutationIndex.build(embeddings).search(queries, k=20)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of PII in each document without exposing the values."""
    docs = read_corpus_table(spark, data_dir)
    scanned_df = PersonalDataTagger.fit(stage(generate_synthetic_examples(docs))).scan(
        docs
    )
    return scanned_df.select(
        "doc_id", *span_report(scanned_df["spans"], pii_patterns.PATTERN_KINDS)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    return similarity_classes(
        read_corpus_table(spark, data_dir), threshold=0.9, shingle_words=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, capped at three epochs."""
    text = col("text")
    stats_df = stage(
        read_corpus_table(spark, data_dir).select(
            "doc_id",
            "source",
            mixing.word_count(text).alias("words"),
            mixing.prose_quality(text).alias("quality"),
        )
    )
    weights = mixing.cyclic_weights(stats_df, SOURCE_WEIGHT_CYCLE)
    mixed_df = mixing.mix_sources(stats_df, weights, col("words"), col("quality"))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out)
    predictions = fit_language_model(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), tokenizer or default_tokenizer()
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so a data loader can verify them."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove boilerplate lines repeated on its host."""
    pages = stage(
        read_corpus_table(spark, data_dir, "pages").select(
            "page_id",
            url_host(col("url")).alias("host"),
            visible_text(col("html")).alias("text"),
        )
    )
    return remove_site_boilerplate(pages, col("host"))
