"""Encode texts with a pretrained ``tokenizers`` vocabulary."""

import json
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetmart.llm.batches import (
    as_numpy,
    sizes_to_offsets,
    array_from_bytes,
    utf8_bytes,
)

REMEMBERED_SEGMENTS = 500_000

_WORDS_PER_CALL = 256
_MAX_CACHED_WORD_LENGTH = 64
# True for UTF-8 lead bytes that cannot start a whitespace character.
_IS_WORD_START_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, read on the driver so that executors do not need the file.

    ``token_bytes`` holds each token's byte length for plain byte-level tokenizers, else ``None``.
    """

    definition: str
    token_bytes: np.ndarray | None

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            return cls(definition, None)
        sizes = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        return cls(
            definition, np.bincount(list(sizes), list(sizes.values())).astype(np.int32)
        )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, much faster.

    A byte-level tokenizer never merges across the start of a word, and most words repeat, so texts
    are split there and each distinct segment is encoded once. Other tokenizers encode whole texts.
    Segments are cached in an Arrow table, which is several times smaller than a dictionary.
    """

    def __init__(self, vocabulary: Vocabulary):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = vocabulary.token_bytes
        self._known = pa.schema(
            {"segment": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat uint32 array of ids and a token count per text."""
        data, offsets = utf8_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_split[:-1] = _safe_split_points(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        segments = array_from_bytes(data, splits, pa.binary()).dictionary_encode()
        ids, id_offsets = utf8_bytes(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(np.uint32),
            np.diff(id_offsets[np.searchsorted(splits, offsets)]) // 4,
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return each distinct segment's token ids as bytes, encoding any cache misses."""
        indices = pc.index_in(self._known["segment"], segments)
        cache_hits = self._known.filter(indices.is_valid())
        indices = as_numpy(indices.drop_null())
        miss_indices = np.delete(np.arange(len(segments)), indices)
        uncached = segments.take(miss_indices)
        new_entries = pa.table(
            {"segment": uncached, "ids": self._encode_segments(uncached)}
        )

        retained = cache_hits if len(self._known) > REMEMBERED_SEGMENTS else self._known
        is_cacheable = pc.less_equal(
            pc.binary_length(uncached), _MAX_CACHED_WORD_LENGTH
        )
        self._known = pa.concat_tables([retained, new_entries.filter(is_cacheable)])
        ids = pa.concat_tables([cache_hits, new_entries])["ids"].combine_chunks()
        return ids.take(np.argsort(np.concatenate([indices, miss_indices])))

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        texts = as_numpy(segments)
        encoded = np.empty(len(segments), object)
        data, offsets = utf8_bytes(segments)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_word = (data[starts] == ord(" ")) & _IS_WORD_START_BYTE[
            data[starts + (sizes > 1)]
        ]
        is_word &= self._token_bytes is not None

        word_indices = np.flatnonzero(is_word)
        for batch_start in range(0, len(word_indices), _WORDS_PER_CALL):
            batch = word_indices[batch_start : batch_start + _WORDS_PER_CALL]
            encoded[batch] = self._encode_words(texts[batch], sizes[batch])
        for index in np.flatnonzero(~is_word):
            encoded[index] = self._ids(texts[index]).tobytes()
        return pa.array(encoded, pa.binary())

    def _encode_words(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode space-prefixed words in one call, then split the ids by word byte offsets."""
        ids = self._ids(b"".join(words))
        splits = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes)
        )
        packed = ids.tobytes()
        spans = pairwise((splits * ids.itemsize).tolist())
        return np.array([packed[start:end] for start, end in spans], object)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions that always start a pre-token.

    These are a word's leading space, a period or comma after a lowercase letter, and a newline
    after a visible ASCII character.
    """
    before, after = data[:-1], data[1:]
    is_split = np.zeros(len(data), bool)
    is_split[:-1] = (before == ord(" ")) & _IS_WORD_START_BYTE[after]
    is_punctuation = (after == ord(".")) | (after == ord(","))
    is_split[1:] |= is_punctuation & (before >= ord("a")) & (before <= ord("z"))
    is_split[1:] |= (after == ord("\n")) & (before > ord(" ")) & (before <= ord("~"))
    return is_split


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokens map exactly to input bytes and never cross ``_safe_split_points``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" .,\n")
            for token in config["added_tokens"]
        )
    )
