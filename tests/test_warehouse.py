"""Tests for warehouse table storage, publishing and catalog registration."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, lit

from smeltery.schemas import Table
from smeltery.sources.releases import ConcurrentWriteError
from smeltery.sources.warehouse import Warehouse
from tests.helpers import as_multiset, create_df, explain_plan

ITEMS_TABLE = Table("gold", "items", "id int, name string", merge_key="id")
OTHERS_TABLE = Table("gold", "others", ITEMS_TABLE.ddl)


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(spark, ITEMS_TABLE.ddl, rows).coalesce(1)


def with_catalog(warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, str(warehouse.root), f"test_{uuid.uuid4().hex}_")


def test_define_creates_empty_tables_and_preserves_existing_tables(warehouse, items):
    warehouse.replace(ITEMS_TABLE, items((1, "a")))
    warehouse.define(ITEMS_TABLE, OTHERS_TABLE)

    assert as_multiset(warehouse.read(ITEMS_TABLE)) == as_multiset([(1, "a")])
    assert warehouse.read(OTHERS_TABLE).dtypes == [("id", "int"), ("name", "string")]
    assert warehouse.read(OTHERS_TABLE).isEmpty()

    warehouse.define(ITEMS_TABLE, reset=True)
    assert warehouse.read(ITEMS_TABLE).isEmpty()


def test_read_unknown_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="gold.items"):
        warehouse.read(ITEMS_TABLE)


def test_replace_matches_columns_by_name_and_enforces_declared_types(warehouse, items):
    assert as_multiset(
        warehouse.replace(ITEMS_TABLE, items((1, "a")).select("name", "id"))
    ) == as_multiset([(1, "a")])
    with pytest.raises(TypeError, match="declared"):
        warehouse.replace(ITEMS_TABLE, items((1, "a")).withColumn("id", lit("1")))


def test_files_are_sorted_by_the_declared_column(warehouse, items):
    sorted_table = Table("gold", "items", ITEMS_TABLE.ddl, sorted_by="name")
    stored_df = warehouse.replace(sorted_table, items((1, "c"), (2, None), (3, "a")))
    assert [row.id for row in stored_df.collect()] == [2, 3, 1]


def test_failed_write_preserves_existing_rows(warehouse, items):
    warehouse.replace(ITEMS_TABLE, items((1, "a")))
    failing_df = warehouse.spark.range(100, numPartitions=4).selectExpr(
        "int(id) AS id", "if(id < 99, 'b', raise_error('disk on fire')) AS name"
    )
    with pytest.raises(PySparkException):
        warehouse.replace(ITEMS_TABLE, failing_df)

    assert as_multiset(warehouse.read(ITEMS_TABLE)) == as_multiset([(1, "a")])


def test_staged_tables_publish_atomically_with_snapshot_isolation(warehouse, items):
    snapshot_df = warehouse.replace(ITEMS_TABLE, items((1, "old")))
    changes = [
        warehouse.stage(table, items((2, "new")))
        for table in (ITEMS_TABLE, OTHERS_TABLE)
    ]
    assert warehouse.tables() == [ITEMS_TABLE]

    warehouse.publish(*changes)
    reopened = Warehouse(warehouse.spark, str(warehouse.root))
    assert (
        as_multiset(reopened.read(ITEMS_TABLE))
        == as_multiset(reopened.read(OTHERS_TABLE))
        == as_multiset([(2, "new")])
    )
    assert as_multiset(snapshot_df) == as_multiset([(1, "old")])
    [superseded_dir] = warehouse.superseded_folders()
    assert as_multiset(
        warehouse.spark.read.parquet(f"{superseded_dir}/rows/batch_no=0")
    ) == as_multiset(snapshot_df)


def test_publishing_stale_update_raises_concurrent_write_error(warehouse, items):
    stale_update = warehouse.stage_addition(
        ITEMS_TABLE, items((1, "late")), warehouse.release()
    )
    warehouse.replace(ITEMS_TABLE, items((2, "first")))
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(stale_update)


def test_upsert_replaces_existing_rows_by_key_in_python_and_sql(warehouse, items):
    warehouse = with_catalog(warehouse)
    warehouse.replace(ITEMS_TABLE, items((1, "a"), (None, "no key")))
    append_df = items((2, "b"), (2, "b again"), (3, "c"))
    release = warehouse.publish(
        warehouse.stage_addition(ITEMS_TABLE, append_df, warehouse.release())
    )

    upsert = warehouse.stage_upsert(
        ITEMS_TABLE, items((2, "B"), (None, "new")), release
    )
    release = warehouse.publish(upsert)
    warehouse.publish(
        warehouse.stage_addition(ITEMS_TABLE, items((2, "later")), release)
    )

    expected = as_multiset(
        [(1, "a"), (None, "no key"), (2, "B"), (3, "c"), (None, "new"), (2, "later")]
    )
    assert (
        as_multiset(warehouse.read(ITEMS_TABLE))
        == as_multiset(warehouse.catalog.sql("TABLE items"))
        == expected
    )
    assert as_multiset(warehouse.replaced_by(upsert)) == as_multiset(
        [(2, "b"), (2, "b again")]
    )


def test_upsert_with_keys_across_files_writes_only_incoming_rows(spark, warehouse):
    base_df = spark.range(10_000, numPartitions=8).selectExpr(
        "int(id) AS id", "'old' AS name"
    )
    original_files = warehouse.replace(ITEMS_TABLE, base_df).inputFiles()
    updates_df = base_df.filter("id % 500 = 0").withColumn("name", lit("new"))
    upsert = warehouse.stage_upsert(ITEMS_TABLE, updates_df, warehouse.release())
    merged_df = warehouse.read(ITEMS_TABLE, warehouse.publish(upsert))

    assert upsert.rows_written == 20 and set(original_files) <= set(
        merged_df.inputFiles()
    )
    assert as_multiset(merged_df.groupBy("name").count()) == as_multiset(
        [("old", 9980), ("new", 20)]
    )


def test_release_file_size_stays_constant_and_compaction_merges_batches(
    warehouse, items
):
    warehouse.replace(ITEMS_TABLE, items((1, "stays")))
    release_sizes = set()
    for version in range(5):
        upsert = warehouse.stage_upsert(
            ITEMS_TABLE, items((2, f"v{version}")), warehouse.release()
        )
        release_number = warehouse.publish(upsert).number
        release_sizes.add(
            len((warehouse.root / f"_releases/{release_number:010d}.json").read_text())
        )
        assert (
            Warehouse(warehouse.spark, str(warehouse.root)).release()
            == warehouse.release()
        )
    warehouse.compact(ITEMS_TABLE)

    assert len(release_sizes) == len(warehouse.read(ITEMS_TABLE).inputFiles()) == 1
    assert as_multiset(warehouse.read(ITEMS_TABLE)) == as_multiset(
        [(1, "stays"), (2, "v4")]
    )
    assert len(warehouse.superseded_folders()) == 1


def test_unpublished_batch_is_not_visible_to_readers(warehouse, items):
    warehouse = with_catalog(warehouse)
    warehouse.replace(ITEMS_TABLE, items((1, "a")))
    release = warehouse.release()
    conflicting_upsert, successful_upsert = (
        warehouse.stage_upsert(ITEMS_TABLE, items((n, "new")), release) for n in (1, 2)
    )
    warehouse.publish(successful_upsert)
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(conflicting_upsert)

    expected = as_multiset([(1, "a"), (2, "new")])
    assert (
        as_multiset(warehouse.read(ITEMS_TABLE))
        == as_multiset(warehouse.catalog.sql("TABLE items"))
        == expected
    )


def test_catalog_query_plans_as_plain_scan_of_current_version(warehouse, items):
    warehouse = with_catalog(warehouse)
    for name in ("old", "new"):
        current_df = warehouse.replace(ITEMS_TABLE, items((1, name)))
    catalog_df = warehouse.catalog.sql("TABLE items")

    assert catalog_df.inputFiles() == current_df.inputFiles()
    assert "Join" not in explain_plan(catalog_df) and "Subquery" not in explain_plan(
        catalog_df
    )


def test_valid_and_rejected_rows_are_written_to_separate_tables_in_one_pass(
    warehouse, items
):
    warehouse = with_catalog(warehouse)
    rejects_table = Table("gold", "refused", "reason string")
    input_df = items((1, "a"), (None, "b")).withColumn("reason", lit("no id"))
    warehouse.publish(
        *warehouse.stage_with_rejects(
            ITEMS_TABLE, rejects_table, input_df, isnull("id")
        )
    )
    assert as_multiset(warehouse.read(ITEMS_TABLE)) == as_multiset([(1, "a")])
    assert as_multiset(warehouse.catalog.sql("TABLE items")) == as_multiset([(1, "a")])

    warehouse.replace(ITEMS_TABLE, items((2, "c")))
    assert as_multiset(warehouse.catalog.sql("TABLE refused")) == as_multiset(
        [("no id",)]
    )
    assert warehouse.superseded_folders(rejects_table) == []


def test_sql_reflects_table_replacements_including_schema_changes(warehouse, items):
    warehouse = with_catalog(warehouse)
    warehouse.define(ITEMS_TABLE)
    assert warehouse.catalog.sql("TABLE items").isEmpty()

    warehouse.replace(ITEMS_TABLE, items((1, "a")))
    assert as_multiset(warehouse.catalog.sql("TABLE items")) == as_multiset([(1, "a")])

    warehouse.replace(Table("gold", "items", "id bigint"), warehouse.spark.range(1))
    assert as_multiset(warehouse.catalog.sql("TABLE items")) == as_multiset([(0,)])
    assert warehouse.spark.catalog.currentDatabase() == "default"


def test_session_without_metastore_can_register_stored_tables(spark, tmp_path, items):
    warehouse = Warehouse(spark, str(tmp_path / "a folder with spaces"))
    warehouse.replace(ITEMS_TABLE, items((1, "a")))

    reopened = with_catalog(warehouse)
    reopened.register_tables()
    assert as_multiset(reopened.catalog.sql("TABLE items")) == as_multiset([(1, "a")])
