"""Tests for partition pruning in analyst queries, ad hoc SQL, table layouts and compaction."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from daybook.runtime import unique_name
from daybook.schemas import FACT
from daybook.storage import folders
from daybook.warehouse import compaction
from daybook.warehouse.analyst import (
    get_top_products_for_calendar_month,
    get_top_products_month_to_date,
    get_recent_region_revenue,
)
from daybook.warehouse.compaction import (
    CompactionMismatchError,
    compact,
    compact_table,
    get_file_stats,
)
from daybook.warehouse.layouts import (
    get_or_create_bucketed_rollup,
    create_unpartitioned_copy,
    compute_date_totals,
    compute_region_totals,
)
from daybook.warehouse.tables import Warehouse, load_rollups_from_fact
from tests.rows import DAY, collect_multiset, day, make_df, get_physical_plan, make_sale

LAST_MARCH = date(2024, 3, 31)
UNITS_BY_DATE = {
    LAST_MARCH: 1,
    day(-17): 2,
    day(-8): 4,
    day(-7): 8,
    DAY: 16,
    day(1): 32,
}


@pytest.fixture(scope="module")
def fact(spark):
    return make_df(
        spark,
        FACT,
        [
            make_sale(1, quantity=units, run_date=run_date)
            for run_date, units in UNITS_BY_DATE.items()
        ],
    )


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def loaded(spark, fact, location):
    warehouse = Warehouse(spark, unique_name("test"), location)
    load_rollups_from_fact(fact, *warehouse.tables)
    return warehouse


@pytest.fixture
def scattered(spark, warehouse):
    """Create a table with four files in one date partition and one in the next, and return its name."""
    table_name = warehouse.name_of("fact")
    for run_date, num_files in ((day(0), 4), (day(1), 1)):
        df = make_df(
            spark, FACT, [make_sale(i % 30, run_date=run_date) for i in range(40)]
        )
        df.repartition(num_files).write.mode("append").partitionBy(
            "run_date"
        ).saveAsTable(table_name)
    return table_name


def get_scanned_dates(df):
    return {
        date.fromisoformat(Path(path).parent.name.partition("=")[2])
        for path in df.inputFiles()
    }


def test_seven_day_lookback_spans_eight_dates_ending_on_as_of_date(loaded):
    assert collect_multiset(get_recent_region_revenue(loaded, DAY)) == {
        ("Coast", 240.0, 1): 1
    }


def test_product_queries_prune_partitions(loaded):
    assert get_scanned_dates(get_top_products_month_to_date(loaded, DAY)) == {
        day(-8),
        day(-7),
        DAY,
    }
    assert get_scanned_dates(get_top_products_for_calendar_month(loaded, DAY)) == set(
        UNITS_BY_DATE
    ) - {day(-17)}


def test_partitioned_table_prunes_while_unpartitioned_copy_filters_rows(loaded):
    partitioned_df = compute_date_totals(loaded.by_region.read(), DAY)
    unpartitioned_df = compute_date_totals(create_unpartitioned_copy(loaded), DAY)
    assert get_scanned_dates(partitioned_df) == {DAY}
    assert ") Filter" not in get_physical_plan(
        partitioned_df
    ) and ") Filter" in get_physical_plan(unpartitioned_df)
    assert (
        collect_multiset(partitioned_df)
        == collect_multiset(unpartitioned_df)
        == {(160, 16, 1): 1}
    )


def test_region_filter_prunes_buckets_and_full_scan_is_not_bucketed(
    loaded, fact, set_conf
):
    table = get_or_create_bucketed_rollup(loaded)
    load_rollups_from_fact(fact, table)
    assert "Bucketed: true" not in get_physical_plan(
        compute_region_totals(table.read())
    )
    set_conf("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    assert "SelectedBucketsCount: 1 out of 5" in get_physical_plan(
        table.read().filter("region = 'Coast'")
    )
    assert get_scanned_dates(table.read()) == set(UNITS_BY_DATE)


def test_analyst_sql_binds_parameters_and_preserves_sort_order(loaded):
    query = "SELECT total_units FROM sales_by_region WHERE txn_date < :as_of ORDER BY 1 DESC; "
    assert [row.total_units for row in loaded.sql(query, as_of=DAY).collect()] == [
        8,
        4,
        2,
        1,
    ]


def test_analyst_sql_supports_explain_show_and_describe(loaded):
    plan_df = loaded.sql(
        "explain formatted SELECT * FROM sales_by_region WHERE txn_date = :as_of",
        as_of=DAY,
    )
    assert "PartitionFilters: [isnotnull(txn_date" in plan_df.first()[0]
    assert loaded.sql("SHOW PARTITIONS sales_by_region_product;").count() == len(
        UNITS_BY_DATE
    )
    assert ("total_units", "bigint") in collect_multiset(
        loaded.sql("DESCRIBE sales_by_region"), "col_name", "data_type"
    )
    assert "sales_by_region" in collect_multiset(loaded.sql("SHOW TABLES"), "tableName")
    assert collect_multiset(
        loaded.sql("/* it's */ SELECT '; -- kept'; -- dropped")
    ) == {"; -- kept": 1}


def test_externally_created_tables_are_read_and_loaded_by_column_name(
    spark, fact, tmp_path
):
    database = unique_name("test")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}'")
    spark.sql(
        f"CREATE TABLE {database}.sales_by_region (total_units INT, region STRING, total_revenue DOUBLE, "
        "total_transactions INT, txn_date STRING) USING parquet PARTITIONED BY (txn_date)"
    )
    values_sql = ", ".join(
        f"(1, 'Hills', 2.5, 1, '{txn_date}')" for txn_date in (day(-1), DAY, "unknown")
    )
    spark.sql(f"INSERT INTO {database}.sales_by_region VALUES {values_sql}")
    warehouse = Warehouse(spark, database)
    load_rollups_from_fact(fact, *warehouse.tables, dates=[day(-7), DAY])
    assert collect_multiset(get_recent_region_revenue(warehouse, DAY)) == {
        ("Coast", 240.0, 1): 1,
        ("Hills", 2.5, 2): 1,
    }
    assert warehouse.by_region.dates() == {day(-7), day(-1), DAY}
    assert get_scanned_dates(warehouse.by_region.read([DAY])) == {DAY}
    assert type(Warehouse(spark, database).by_region_product) is type(
        warehouse.by_region_product
    )


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE sales_by_region",
        "INSERT INTO sales_by_region SELECT 1",
        "EXPLAIN DROP TABLE sales_by_region",
        "SHOW TABLES; DROP TABLE sales_by_region",
    ],
)
def test_analyst_sql_is_read_only(loaded, statement):
    with pytest.raises(ParseException):
        loaded.sql(statement)


@pytest.mark.usefixtures("loaded")
def test_new_catalog_recovers_existing_partitions(spark, location):
    assert Warehouse(spark, unique_name("test"), location).by_region.dates() == set(
        UNITS_BY_DATE
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, scattered
):
    rows_before = collect_multiset(spark.table(scattered))
    report_df = compact_table(spark, scattered)
    assert collect_multiset(report_df, "run_date", "files", "compacted") == {
        (day(0), 4, True): 1,
        (day(1), 1, False): 1,
    }
    assert collect_multiset(
        get_file_stats(spark.table(scattered), "run_date"), "files"
    ) == {1: 2}
    assert collect_multiset(spark.table(scattered)) == rows_before
    assert collect_multiset(compact_table(spark, scattered), "compacted") == {False: 2}


def test_compacted_partitions_can_be_overwritten_and_cleared(
    spark, warehouse, tmp_path
):
    table = warehouse.dated_table("fact", FACT)
    dates = [day(0), day(1), day(2)]
    df = make_df(spark, FACT, [make_sale(i, run_date=dates[i % 3]) for i in range(30)])
    table.replace(df, dates, cluster=False)
    assert collect_multiset(compact_table(spark, table.name), "compacted") == {True: 3}
    table.replace(make_df(spark, FACT, [make_sale("new")]), dates[:2])
    assert collect_multiset(table.read(), "run_date") == {day(0): 1, day(2): 10}
    recovered_table = Warehouse(
        spark, unique_name("test"), f"{tmp_path}/warehouse"
    ).dated_table("fact", FACT)
    assert collect_multiset(recovered_table.read()) == collect_multiset(table.read())
    assert len(recovered_table.read([day(2)]).inputFiles()) == 1


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_compaction_interrupted_at_any_rename_does_not_lose_or_duplicate_rows(
    spark, lake, monkeypatch, renames
):
    lake.fact.replace(
        make_df(spark, FACT, list(map(make_sale, range(9)))).repartition(3),
        [DAY],
        cluster=False,
    )
    rows_before = collect_multiset(lake.fact.read())
    allowed_moves = iter([folders.move] * renames)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(folders, "move", lambda *args: next(allowed_moves)(*args))
        compact(lake.fact)
    assert collect_multiset(lake.fact.read()) == rows_before

    lake.fact.replace(make_df(spark, FACT, [make_sale("reloaded")]), [DAY])
    compact(lake.fact)
    assert collect_multiset(lake.fact.read(), "txn_id") == {"reloaded": 1}


def test_partition_above_target_size_is_compacted_into_multiple_files(spark, scattered):
    max_partition_bytes = max(
        collect_multiset(get_file_stats(spark.table(scattered), "run_date"), "bytes")
    )
    compact_table(spark, scattered, target_bytes=max_partition_bytes // 2 + 1)
    file_counts = collect_multiset(
        get_file_stats(spark.table(scattered), "run_date"), "run_date", "files"
    )
    assert file_counts == {(day(0), 2): 1, (day(1), 1): 1}


def test_compaction_mismatch_keeps_original_files(spark, scattered, monkeypatch):
    monkeypatch.setattr(compaction, "_deal_into_files", lambda df, *_: df.distinct())
    files_before = sorted(spark.table(scattered).inputFiles())
    with pytest.raises(CompactionMismatchError):
        compact_table(spark, scattered)
    assert sorted(spark.table(scattered).inputFiles()) == files_before
