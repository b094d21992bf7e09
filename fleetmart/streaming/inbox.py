"""Streaming file sources for feed landing directories."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmart import schemas
from fleetmart.loading.deliveries import filter_by_batch_dates, distinct_batch_dates
from fleetmart.sources.scratch import new_scratch_folder


def read_inbox(spark: SparkSession, inbox: str, feed: str, **options: str) -> DataFrame:
    """Stream Parquet files from ``inbox/<feed>`` using the feed's schema.

    By default, a micro-batch reads all new files. Options such as ``maxBytesPerTrigger`` may split
    a batch date across micro-batches, which every job except customer history supports.
    """
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[feed])).options(
        **options
    )
    return reader.option("recursiveFileLookup", "true").parquet(f"{inbox}/{feed}")


def replay(
    feeds: Mapping[str, DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay stored feeds through a streaming job in chunks of consecutive batch dates.

    ``start_query`` receives one stream per feed, and its query must stop once it has processed all
    available data. Each subsequent chunk restarts the query from its checkpoint.
    """
    spark = next(iter(feeds.values())).sparkSession
    inbox = new_scratch_folder(spark, "inbox")
    dates = distinct_batch_dates(*feeds.values())
    chunk_size = max(1, math.ceil(len(dates) / num_chunks))
    for offset in range(0, len(dates) or 1, chunk_size):
        for name, feed in feeds.items():
            filter_by_batch_dates(
                feed, dates[offset : offset + chunk_size]
            ).write.parquet(f"{inbox}/{name}/{offset}")
        start_query(
            *[read_inbox(spark, inbox, name) for name in feeds]
        ).awaitTermination()
