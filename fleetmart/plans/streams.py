"""Streaming jobs that replay the stored feeds in scratch storage.

A replay writes the feed in chunks and stops the stream after each one, so it also exercises
checkpoint recovery. To consume a live inbox, use ``fleetmart stream``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmart.operators.profiling import union_all
from fleetmart.schemas import CUSTOMER_DIM, RENTALS_FACT
from fleetmart.sources.warehouse import Warehouse
from fleetmart.streaming import customers, rentals
from fleetmart.streaming.inbox import replay


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts as records arrive, with exactly-once semantics.

    Facts are available within minutes instead of the next morning, and late data is not dropped.
    """
    facts = _replay_stream(
        spark, data_dir, rentals.start_fact_load, "rental_feed"
    ).read("rentals_fact")
    return facts.filter("record_no IS NOT NULL").select(
        "record_no", "batch_date", *RENTALS_FACT
    )


def stream_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD2 customer dimension from a stream of customer records.

    Batches must contain complete days, in order. The result matches the daily load, including keys.
    """
    warehouse = _replay_stream(
        spark, data_dir, customers.start_customer_history, "customer_feed"
    )
    return warehouse.read("customer_dim").select(*CUSTOMER_DIM)


def stream_latest_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record per rental from a stream with duplicates and corrections.

    Returns the current state of every booking. An older record never overwrites a newer one.
    """
    warehouse = _replay_stream(
        spark, data_dir, rentals.start_latest_rentals, "rental_feed"
    )
    return rentals.latest_rentals(warehouse).read()


def stream_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live revenue per pickup location and day, tracking late rentals separately.

    No dimension lookup is needed, so it includes rentals that cannot be loaded as facts yet.
    """
    warehouse = _replay_stream(
        spark, data_dir, rentals.start_location_revenue, "rental_feed"
    )
    return warehouse.read("location_revenue")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid records as they arrive, and flag locations that send too many.

    Detects a faulty source on the same day, before the load drops its rentals.
    """
    return _replay_stream(
        spark, data_dir, rentals.start_feed_health, "rental_feed"
    ).read("feed_health")


def stream_rentals_await_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer rentals for up to three days while waiting for a late-arriving customer record.

    The standard load would drop them. Each is reported as released, expired or still waiting.
    """
    start = customers.start_awaiting_customers
    warehouse = _replay_stream(spark, data_dir, start, "rental_feed", "customer_feed")
    return union_all(map(warehouse.read, customers.TABLES_BY_STATUS.values())).select(
        "record_no", "rental_id", "customer_id", "batch_date", "status", "released_on"
    )


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *feeds: str
) -> Warehouse:
    warehouse = Warehouse(spark, data_dir)
    replay(
        {name: warehouse.read(name) for name in feeds},
        partial(start, warehouse=warehouse),
    )
    return warehouse
