import pytest

from fleetmart.plans import loads
from fleetmart.sources.catalog import create_star_schema
from tests.support.compare import assert_same_rows
from tests.support.tables import march


def test_rerunning_setup_resets_tables_without_deleting_files(
    spark, awkward_dir, tmp_path
):
    def run_setup() -> list:
        args = (str(tmp_path), "set_up_twice", march(1), march(10))
        return loads.warehouse_setup(spark, awkward_dir, *args).collect()

    first_result = run_setup()
    spark.sql("INSERT INTO set_up_twice.location_dim VALUES (99, 'L99', 'Extra')")
    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(run_setup(), first_result)
    assert files_before < set(tmp_path.rglob("*"))
    assert spark.table("set_up_twice.date_dim").count() == 10
    assert_same_rows(
        spark.table("set_up_twice.location_dim"),
        [(1, "", None), (2, "L1", "north"), (3, "L20", "West")],
    )


def test_existing_tables_are_not_replaced_by_default(spark, tmp_path):
    create_star_schema(spark, "taken", str(tmp_path / "it's here"))
    with pytest.raises(ValueError, match="exists already"):
        create_star_schema(spark, "taken", str(tmp_path))


def test_managed_table_is_never_dropped(spark, tmp_path):
    spark.sql("CREATE NAMESPACE managed")
    spark.range(3).write.saveAsTable("managed.car_dim")
    with pytest.raises(ValueError, match="not an external table"):
        create_star_schema(spark, "managed", str(tmp_path), replace=True)
    assert spark.table("managed.car_dim").count() == 3


def test_rejects_invalid_namespace_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="not a namespace"):
        create_star_schema(spark, "a`.b", str(tmp_path))
