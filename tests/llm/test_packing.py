"""Test that sequence packing round-trips exactly and matches a naive best fit. All texts are synthetic."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetmart.llm import jobs, tokenizing
from fleetmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from fleetmart.llm.tokenizing import Encoder, Vocabulary
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import get_physical_plan

FRAGMENTS = [
    *" \n\t\r.,'aZ9é€\xa0\x85\x1c\x7f 　語🙂",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    inputs = [text or "" for text in texts]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(inputs, add_special_tokens=False)
    ]


def assert_gapless(pieces: list, window: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_segmented_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)]
    path = jobs.default_tokenizer().replace(jobs.TOKENIZER_FILE, name)
    ids, sizes = Encoder(Vocabulary.from_file(path)).encode(
        pa.array(["skipped", *texts])[1:]
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
    ] == reference_token_ids(path, texts)


@pytest.mark.parametrize("remembered", [0, 300, tokenizing.REMEMBERED_SEGMENTS])
def test_encoder_cache_size_does_not_affect_token_ids(monkeypatch, remembered):
    monkeypatch.setattr(tokenizing, "REMEMBERED_SEGMENTS", remembered)
    rng = random.Random(2)
    path = jobs.default_tokenizer()
    batches = [
        [generate_text(rng, 200), "".join(rng.choices(FRAGMENTS, k=90)), "x" * 99]
        for _ in range(6)
    ]
    batches = [[""], *batches, batches[-1], ["", ""], ["known"], ["known"], batches[0]]
    encoder = Encoder(Vocabulary.from_file(path))
    actual = []
    for texts in batches:
        ids, sizes = encoder.encode(pa.array(texts))
        actual += [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ]
    assert actual == reference_token_ids(
        path, [text for texts in batches for text in texts]
    )


@given(st.integers(1, 40), st.lists(st.integers(0, 1000), max_size=60))
@settings(deadline=None)
def test_best_fit_decreasing_matches_reference(window, raw_lengths):
    lengths = np.array([1 + raw_length % window for raw_length in raw_lengths], int)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= window), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    sequence_ids, _ = best_fit_decreasing(lengths, window)
    assert sorted(np.bincount(sequence_ids, lengths)) == sorted(bin_loads)


def test_packing_round_trips_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")]
    rows += [(4, generate_text(rng, 250_000))]
    rows += [
        (doc_id, generate_text(rng, rng.randrange(30))) for doc_id in range(10, 90)
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).coalesce(2)
    packed_df = pack_documents(
        docs_df, jobs.default_tokenizer(), window=48, end_id=7, pool_tokens=500
    )
    pieces = packed_df.collect()
    assert_gapless(pieces, 48)
    assert all(p.length == 48 or p.start + p.length == p.doc_tokens for p in pieces)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 48, pad_id=9).collect()
    }
    for row in sequences.values():
        padding = 0 if row.tokens.bit_count() == 1 else 48 - row.tokens
        assert np.frombuffer(row.ids, "<u4")[row.tokens :].tolist() == [9] * padding
    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(jobs.default_tokenizer(), [t for _, t in rows])
    ):
        expected[doc_id] += [*ids, 7]
    assert reconstructed == expected


def test_packing_is_independent_of_row_order_within_partition(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, 3)) for doc_id in range(50)]

    def pack_rows(input_rows: list):
        docs_df = spark.createDataFrame(
            input_rows, "doc_id long, text string"
        ).coalesce(1)
        return pack_documents(docs_df, jobs.default_tokenizer(), window=64)

    assert_same_rows(pack_rows(rows), pack_rows(rows[::-1]))


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_texts_df(spark, []), jobs.default_tokenizer()).isEmpty()


def test_job_packs_all_tokens_with_low_padding_and_no_shuffle(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    packed_df = jobs.packed_pieces(spark, sample_dir)
    expected = []
    for doc, ids in zip(
        docs,
        reference_token_ids(jobs.default_tokenizer(), [doc["text"] for doc in docs]),
    ):
        ids_with_eos = np.array([*ids, 0], "<u4")
        for start in range(0, len(ids_with_eos), 1024):
            piece = ids_with_eos[start : start + 1024]
            expected.append(
                (doc["doc_id"], start, len(piece), zlib.crc32(piece), len(ids_with_eos))
            )
    pieces = packed_df.collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert sum(piece.length for piece in pieces) > 0.99 * 1024 * assert_gapless(
        pieces, 1024
    )
    assert "Exchange" not in get_physical_plan(packed_df)
