"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Documents longer than the context window are first split into full windows. The remainders are not
split further. Each is placed, longest first, in the open sequence with the least remaining
capacity that fits it.

A buffer of thousands of documents packs as efficiently as the whole corpus. Each task therefore
packs its own partition, one bounded buffer at a time, without shuffling text or tokens.
"""

from collections.abc import Generator, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fleetmart.llm.batches import (
    sizes_to_offsets,
    iter_text_chunks,
    array_from_bytes,
    sanitize_utf8,
    limit_arrow_batch_size,
    concat_ranges,
    release_memory,
)
from fleetmart.llm.tokenizing import Encoder, Vocabulary

BUFFER_TOKENS = 2**23

_TOKEN_ID_BYTES = 4
_SEQUENCES_PER_PARTITION = 2**33
_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    pool_tokens: int = BUFFER_TOKENS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack it, returning one row per piece.

    Each row has the document's id and ``doc_tokens``, the piece's ``start`` and ``length`` within
    the document, its token ``ids`` as little-endian unsigned 32-bit integers, and its
    ``sequence_id`` and ``offset``. Sequence ids are unique but not consecutive. A recomputed task
    produces the same pieces regardless of input row order.

    Null or empty text yields only the end token, and invalid UTF-8 is replaced with U+FFFD. Every
    row is packed, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces no pieces.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = Vocabulary.from_file(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for buffer in _buffer_chunks(
            _tokenize_batches(batches, vocabulary, end_id), pool_tokens
        ):
            num_sequences += yield from _pack_buffer(buffer, window, num_sequences)
        release_memory()

    rows = docs.select(
        docs[id_column].alias("doc"), sanitize_utf8(docs[text]).alias("text")
    )
    return (
        rows.sortWithinPartitions(xxhash64("doc", "text"))
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack_partition, f"doc {rows.dtypes[0][1]}, {_PIECE_SCHEMA}")
        .withColumnRenamed("doc", id_column)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return ``ids``, the unpadded ``tokens`` count and piece ``offsets`` per ``sequence_id``.

    Sequences are padded to ``window``, except for power-of-two lengths, which can be batched as is.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    num_tokens = F.sum("length")
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded_length = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(window).cast("int")
    )
    padding = lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little"))
    return pieces.groupBy("sequence_id").agg(
        rpad(ids, padded_length * _TOKEN_ID_BYTES, padding).alias("ids"),
        num_tokens.alias("tokens"),
        sorted_pieces["offset"].alias("offsets"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's 0-based sequence index and offset. Ties preserve input order."""
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = _CapacityTree(window)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        sequence, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence + 1)
        sequences[piece], offsets[piece] = sequence, window - capacity
        if capacity > length:
            open_sequences.put(sequence, capacity - length)
    return sequences, offsets


class _CapacityTree:
    """A segment tree over remaining capacities. Each node stores the maximum in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << (window - 1).bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = {}

    def put(self, sequence: int, capacity: int) -> None:
        self._sequences.setdefault(capacity, []).append(sequence)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit (sequence, capacity) for ``length``, or return None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._sequences[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


class _TokenizedChunk(NamedTuple):
    partition: int
    docs: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[_TokenizedChunk]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        release_memory()
        for row_slice, texts in iter_text_chunks(batch["text"]):
            ids, sizes = encoder.encode(texts)
            terminated_ids = np.insert(ids, np.cumsum(sizes), end_id).astype(
                "<u4", copy=False
            )
            partition = batch["partition"][0].as_py()
            yield _TokenizedChunk(
                partition,
                batch["doc"][row_slice],
                terminated_ids,
                sizes.astype(np.int64) + 1,
            )


def _buffer_chunks(
    chunks: Iterable[_TokenizedChunk], pool_tokens: int
) -> Iterator[list[_TokenizedChunk]]:
    """Group chunks into buffers of about ``pool_tokens`` tokens.

    The yielded list is cleared and reused, so a task never holds two buffers in memory.
    """
    buffer, num_tokens = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_tokens += len(chunk.ids)
        if num_tokens >= pool_tokens:
            yield buffer
            buffer.clear()
            num_tokens = 0
    if buffer:
        yield buffer


def _pack_buffer(
    buffer: list[_TokenizedChunk], window: int, start_index: int
) -> Generator[pa.RecordBatch, None, int]:
    """Yield the buffer's packed pieces and return the number of sequences created.

    Sequences are numbered from ``start_index`` within the partition.
    """
    pieces = [_split_into_pieces(chunk, window) for chunk in buffer]
    lengths = [chunk_pieces["length"] for chunk_pieces in pieces]
    sequences, offsets = best_fit_decreasing(np.concatenate(lengths), window)
    base_id = buffer[0].partition * _SEQUENCES_PER_PARTITION + start_index
    ends = np.cumsum(list(map(len, lengths)))
    for chunk_pieces, chunk_sequences, chunk_offsets in zip(
        pieces, np.split(sequences, ends), np.split(offsets, ends)
    ):
        yield pa.record_batch(
            {
                **chunk_pieces,
                "sequence_id": base_id + chunk_sequences,
                "offset": chunk_offsets,
            }
        )
    return sequences.max() + 1


def _split_into_pieces(chunk: _TokenizedChunk, window: int) -> dict:
    """Split each document into full windows plus any remainder."""
    piece_counts = -(-chunk.sizes // window)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(0, piece_counts) * window
    lengths = np.minimum(chunk.sizes[doc_indices] - starts, window)
    return {
        "doc": chunk.docs.take(doc_indices),
        "start": starts,
        "length": lengths,
        "ids": array_from_bytes(
            chunk.ids, sizes_to_offsets(lengths) * _TOKEN_ID_BYTES, pa.binary()
        ),
        "doc_tokens": chunk.sizes[doc_indices],
    }
