"""Vectorized text processing in Spark tasks, using size-bounded Arrow chunks."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**21
CHUNK_ROWS = 4096

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_text_columns(
    docs: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], Mapping[str, object]],
    output_ddl: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``compute`` to chunks of the text column.

    Only the text is sent to Python, after ``sanitize_utf8``; nulls are treated as empty strings.
    Other columns pass through unless replaced by an output column of the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def derive(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, rows=chunk_rows):
                outputs = compute(texts)
                arrays = [pa.array(outputs[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    # Wrap the UDF in a generator so Catalyst doesn't re-evaluate it for downstream filters.
    derived = inline(array(derive(sanitize_utf8(docs[text_column]))))
    return docs.drop(*schema.names).select("*", derived)


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes, which Spark accepts but Python rejects, with U+FFFD."""
    return make_valid_utf8(text.cast("string"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at two chunks, unless the session already sets a limit.

    The JVM and Python each buffer a full batch off-heap, where Spark cannot track or spill it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so workers reused across tasks don't stay at peak usage."""
    gc.collect(1)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, rows: int = CHUNK_ROWS
) -> Iterator[tuple[slice, pa.Array]]:
    """Split a batch into consecutive ``(slice, texts)`` chunks, replacing nulls with empty strings.

    Texts are never split. A chunk ends once it reaches ``chunk_bytes`` bytes or ``rows`` texts.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop = (
            np.searchsorted(
                end_offsets, (end_offsets[start - 1] if start else 0) + chunk_bytes
            )
            + 1
        )
        chunk_slice = slice(start, int(min(stop, start + rows, len(texts))))
        yield chunk_slice, texts[chunk_slice].fill_null("").cast(pa.string())
        start = chunk_slice.stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets that delimit each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying only if its memory layout requires it."""
    return values.to_numpy(zero_copy_only=False)


def to_long_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an ``array<long>`` column from flat 64-bit values and per-row sizes."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), values.view(np.int64)
    )
