import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from fleetmart.sources.rollup import Rollup
from fleetmart.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows
from tests.support.tables import march


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3), step=1, kept="yes")
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 10), step=2)
    assert_same_rows(table.read(), [(10,), (11,), (12,)])
    assert_same_rows(snapshot_df, [(0,), (1,), (2,)])
    assert table.notes() == {"step": 2, "kept": "yes"}


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(2), step=1)
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, step=2)
    assert (table.read().count(), table.notes()) == (2, {"step": 1})


def test_uncommitted_directories_are_ignored(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "write=wabandoned"))
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1))
    assert table.read().count() == 1


def test_overwrites_only_specified_partitions_including_those_without_new_rows(
    spark, tmp_path
):
    def make_df(*values):
        return spark.createDataFrame(values, "day date, label string")

    table = VersionedTable(spark, str(tmp_path), partition_by="day")
    table.replace(
        make_df((None, "old"), (march(1), "old"), (march(2), "old"), (march(3), "old"))
    )
    table.replace_partitions(make_df((march(2), "new")), [march(2), march(3)])
    assert_same_rows(
        table.read(), [(None, "old"), (march(1), "old"), (march(2), "new")]
    )


def test_multi_task_write_produces_one_file_per_partition(spark, tmp_path):
    df = spark.range(80, numPartitions=8).selectExpr(
        "make_date(2025, 3, 1 + int(id % 2)) AS day"
    )
    table = VersionedTable(spark, str(tmp_path), partition_by="day")
    table.replace_partitions(df.withColumn("label", lit("new")), [march(1), march(2)])
    assert (table.read().count(), len(table.read().inputFiles())) == (80, 2)


def test_append_preserves_columns_and_rejects_type_mismatch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.sql("SELECT 1 AS id, 'first' AS note"))
    table.append(spark.sql("SELECT 2 AS id"))
    with pytest.raises(ValueError, match="holds id as int"):
        table.append(spark.sql("SELECT 'three' AS id"))
    assert_same_rows(table.read(), [(1, "first"), (2, None)])


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("key", [None, "id"])
def test_incremental_rollup_matches_full_aggregation(spark, tmp_path, key):
    table = VersionedTable(spark, str(tmp_path), key and "bucket")
    for batch_no in range(1, 5):
        Rollup(table, add_up, key).merge(spark.range(batch_no).withColumn("n", lit(1)))
        assert_same_rows(
            table.read().select("id", "n"), [(i, batch_no - i) for i in range(batch_no)]
        )


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    rollup = Rollup(
        VersionedTable(spark, str(tmp_path), "bucket"), add_up, "id", buckets=4
    )
    rollup.merge(spark.range(100).withColumn("n", lit(1)))
    files_before = set(rollup.read().inputFiles())
    rollup.merge(spark.range(1).withColumn("n", lit(1)))
    assert len(files_before & set(rollup.read().inputFiles())) == 3
