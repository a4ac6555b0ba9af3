"""Tests for date partition overwrites, upserts and exports, including interrupted writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, md5, raise_error, upper, when

from daybook.channels import ORDERS
from daybook.days import collect_distinct_dates
from daybook.runtime import small_frame
from daybook.schemas import DATE, LONG, STRING, build_schema
from daybook.sources.tables import read_table
from daybook.storage import dated
from daybook.storage.dated import DatePartitionedFolder
from daybook.storage.exports import CsvFolder, export_csv
from daybook.storage.keyed import KeyedFolder
from tests.rows import collect_multiset, day

NOTES_SCHEMA = build_schema(note=STRING, run_date=DATE)
BALANCES_SCHEMA = build_schema(account=LONG, balance=LONG)


@pytest.fixture(params=["folder", "csv", "table", "table made elsewhere"])
def notes(request, spark, tmp_path):
    """Return each type of date-partitioned store, seeded with the note ``old`` in three partitions."""
    if request.param.startswith("table"):
        warehouse = request.getfixturevalue("warehouse")
        if request.param != "table":
            columns_ddl = "(note STRING, run_date STRING)"
            spark.sql(
                f"CREATE TABLE {warehouse.name_of('notes')} {columns_ddl} USING parquet PARTITIONED BY (run_date)"
            )
        store = warehouse.dated_table("notes", NOTES_SCHEMA)
    else:
        store_cls = CsvFolder if request.param == "csv" else DatePartitionedFolder
        store = store_cls(spark, str(tmp_path / "my notes"), NOTES_SCHEMA)
    dates = [day(0), day(1), day(2)]
    store.replace(
        small_frame(spark, [("old", run_date) for run_date in dates], NOTES_SCHEMA),
        dates,
    )
    return store


def test_replace_overwrites_only_specified_partitions(spark, notes):
    files_before = notes.read([day(2)]).inputFiles()
    notes.replace(
        small_frame(spark, [("new", day(0)), ("stray", day(2))], NOTES_SCHEMA),
        [day(0), day(1)],
    )
    assert collect_multiset(notes.read()) == {("new", day(0)): 1, ("old", day(2)): 1}
    assert notes.read([day(2)]).inputFiles() == files_before


def test_replace_can_read_from_partition_being_overwritten(notes):
    notes.replace(notes.read().withColumn("note", upper("note")), [day(0)])
    assert collect_multiset(notes.read(), "note") == {"OLD": 1, "old": 2}


def test_failed_replace_preserves_existing_rows(notes):
    failing_df = notes.read().withColumn("note", raise_error(col("note")))
    with pytest.raises(PySparkException):
        notes.replace(failing_df, [day(0), day(1)])
    assert collect_multiset(notes.read(), "note") == {"old": 3}


@pytest.mark.parametrize("ordered", [False, True])
def test_large_partition_is_written_by_multiple_tasks(
    spark, tmp_path, set_conf, monkeypatch, ordered
):
    monkeypatch.setattr(dated, "SMALL_WRITE_BYTES", 0)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k")
    folder = DatePartitionedFolder(spark, str(tmp_path), NOTES_SCHEMA)
    run_date = when(col("id") < 10, day(0)).otherwise(day(1)).alias("run_date")
    df = spark.range(0, 40_000, numPartitions=8).select(
        md5(F.bin("id")).alias("note"), run_date
    )
    folder.replace(df, [day(0), day(1)], order=[desc("note")] if ordered else [])
    assert len(folder.read([day(0)]).inputFiles()) == 1
    assert len(folder.read([day(1)]).inputFiles()) >= 3


def test_unpartitioned_table_is_rejected_to_prevent_data_loss(spark, warehouse):
    table_name = warehouse.name_of("notes")
    spark.sql(f"CREATE TABLE {table_name} (note STRING, run_date DATE) USING parquet")
    with pytest.raises(ValueError, match="not partitioned by run_date"):
        warehouse.dated_table("notes", NOTES_SCHEMA)


def test_csv_export_round_trips(spark, lake, odd_dir, tmp_path):
    orders_df = read_table(spark, odd_dir, "raw_sales")
    dates = collect_distinct_dates(orders_df)
    lake.landing[ORDERS].replace(orders_df, dates)
    export = export_csv(lake.landing[ORDERS], dates, str(tmp_path / "export"))
    assert collect_multiset(export.read()) == collect_multiset(orders_df)
    first_file = next(Path(export.folder_of(dates[0])).glob("*.csv"))
    assert first_file.read_text(encoding="utf-8").startswith(
        ",".join(ORDERS.source_columns) + "\n"
    )


@pytest.mark.parametrize("bucketed", [False, True])
def test_upserts_replace_rows_by_key_across_snapshots(spark, tmp_path, bucketed):
    table = KeyedFolder(
        spark,
        str(tmp_path),
        BALANCES_SCHEMA,
        ("account",),
        max_changes=3,
        bucketed=bucketed,
    )
    expected = {1: 0, 2: 0}
    table.reset(small_frame(spark, list(expected.items()), BALANCES_SCHEMA))
    for changes in ({2: 5, 3: 5}, {2: None}, {4: 7}, {1: 8}):
        table.upsert(small_frame(spark, list(changes.items()), BALANCES_SCHEMA))
        expected |= changes
        assert collect_multiset(table.read()) == dict.fromkeys(expected.items(), 1)
    assert len(list((tmp_path / "snapshots").iterdir())) == 2
    assert collect_multiset(table.lookup(spark.range(3).toDF("account"))) == {
        (1, 8): 1,
        (2, None): 1,
    }


@pytest.mark.parametrize("bucketed", [False, True])
def test_uncommitted_upsert_is_not_visible_and_can_be_retried(
    spark, tmp_path, bucketed
):
    table = KeyedFolder(
        spark, str(tmp_path), BALANCES_SCHEMA, ("account",), bucketed=bucketed
    )
    table.reset(small_frame(spark, [(1, 0)], BALANCES_SCHEMA))
    changes_df = small_frame(spark, [(1, 5)], BALANCES_SCHEMA)
    table.upsert(changes_df)
    (tmp_path / "changes" / "version=2" / "_SUCCESS").unlink()
    assert collect_multiset(table.read()) == {(1, 0): 1}
    table.upsert(changes_df)
    assert collect_multiset(table.read()) == {(1, 5): 1}


def test_bucket_count_scales_with_row_count_beyond_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("daybook.storage.keyed.SNAPSHOT_BUCKET_ROWS", 100)
    table = KeyedFolder(
        spark, str(tmp_path), BALANCES_SCHEMA, ("account",), bucketed=True
    )
    table.reset(spark.range(950).selectExpr("id AS account", "0 AS balance"))
    assert len(table.read().inputFiles()) == 10
    assert table.read().count() == 950
