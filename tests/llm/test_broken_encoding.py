"""Test that every operator that decodes text reads invalid UTF-8 bytes as U+FFFD."""

import os
import random

import pytest
from pyspark.sql.functions import col, lit, make_valid_utf8

from fleetmart.llm import jobs, quality, spans
from fleetmart.llm.jaccard_join import similarity_classes
from fleetmart.llm.language import fit_language_model
from fleetmart.llm.packing import pack_documents
from fleetmart.llm.pii import PersonalDataTagger
from fleetmart.llm.pii_examples import generate_synthetic_examples
from fleetmart.llm.secret_scan import scan_secrets
from tests.llm.support import generate_text

PROSE = generate_text(random.Random(0), 60).encode()

# Synthetic inputs covering a stray Latin-1 byte, a truncated multibyte sequence and a lone surrogate.
INVALID_UTF8_TEXTS = [
    b"caf\xe9 password=made-up-value " + PROSE,
    b"caf\xe9 password=made-up-value " + PROSE + b" more",
    b"write to \xff ann@example.org \xe2\x82",
    b"tari \xed\xa0\x80 moken",
]


def redacted_secrets(docs):
    scanned_df = scan_secrets(docs)
    return scanned_df.withColumn(
        "safe", spans.redact(scanned_df["text"], scanned_df["spans"])
    )


def personal_data(docs):
    return PersonalDataTagger.fit(generate_synthetic_examples(docs)).scan(docs)


def languages(docs):
    return fit_language_model(docs.withColumn("lang", lit("aa"))).identify(docs)


def pieces(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabularies")
    return pack_documents(docs, jobs.default_tokenizer()).drop("sequence_id", "offset")


OPERATORS = [
    redacted_secrets,
    personal_data,
    languages,
    pieces,
    quality.with_statistics,
    similarity_classes,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_invalid_utf8_gives_same_results_as_repaired_text(spark, operator):
    raw_df = spark.createDataFrame(
        list(enumerate(INVALID_UTF8_TEXTS)), "doc_id long, text binary"
    ).coalesce(1)
    invalid_df = raw_df.withColumn("text", col("text").cast("string"))
    repaired_df = invalid_df.withColumn("text", make_valid_utf8("text"))
    actual, expected = (
        sorted(operator(df).drop("text").collect()) for df in (invalid_df, repaired_df)
    )
    assert len(actual) == len(INVALID_UTF8_TEXTS) and actual == expected
