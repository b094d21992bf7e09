"""Pairwise item co-occurrence counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set


def count_cooccurrences(
    df: DataFrame, basket_col: str, item_col: str, entries_per_block: int = 2_000_000
) -> DataFrame:
    """Count the distinct baskets that contain each pair of integer items.

    Returns ``item_a``, ``item_b`` and the count ``shared``, with ``item_a <= item_b``. An item
    paired with itself gives its own basket count. This is the product of the sparse basket-by-item
    matrix with its transpose. Each task multiplies blocks of baskets and emits partial sums, so
    per-basket pairs are never materialised as rows. Each distinct item in a basket counts as one
    entry towards ``entries_per_block``.
    """

    def multiply_block(baskets):
        items, col_indices = np.unique(
            baskets.flatten().to_numpy(), return_inverse=True
        )
        basket_sizes = baskets.value_lengths().to_numpy()
        matrix = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(basket_sizes)), col_indices
        )
        row_indices = np.repeat(np.arange(len(basket_sizes)), basket_sizes)[
            np.argsort(col_indices)
        ]
        for col_index, item_rows in enumerate(
            np.split(row_indices, np.cumsum(np.bincount(col_indices))[:-1])
        ):
            counts = np.bincount(matrix.take(item_rows).flatten().to_numpy())[
                col_index:
            ]
            nonzero_offsets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "item_a": np.full(len(nonzero_offsets), items[col_index]),
                    "item_b": items[col_index + nonzero_offsets],
                    "shared": counts[nonzero_offsets],
                }
            )

    def multiply_in_blocks(batches):
        block, num_entries = [], 0
        for batch in batches:
            block.append(batch["items"])
            num_entries += len(batch["items"].flatten())
            if num_entries >= entries_per_block:
                yield from multiply_block(pa.concat_arrays(block))
                block, num_entries = [], 0
        if num_entries:
            yield from multiply_block(pa.concat_arrays(block))

    return (
        df.groupBy(basket_col)
        .agg(collect_set(col(item_col).cast("bigint")).alias("items"))
        .select("items")
        .mapInArrow(multiply_in_blocks, "item_a bigint, item_b bigint, shared bigint")
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
    )
