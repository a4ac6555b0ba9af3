"""End-to-end CLI tests, from file ingestion to analyst queries."""

import pytest

from daybook import cli
from daybook.operators.rollups import daily_totals
from daybook.runtime import unique_name
from daybook.schemas import FACT, ORDER_SCHEMA
from daybook.storage.dated import DatePartitionedFolder
from tests.rows import (
    DROP_HEADER,
    collect_multiset,
    day,
    make_df,
    make_order,
    make_sale,
)


@pytest.fixture
def daybook(spark, monkeypatch):
    """Return a helper that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def warehouse_options(tmp_path):
    return ["--database", unique_name("test"), "--warehouse", tmp_path / "warehouse"]


def test_backfill_from_files_end_to_end(
    daybook, spark, lake, warehouse_options, tmp_path, capsys
):
    files = {
        f"orders/{day(0)}/part-0": "1,7,Pan,Coast,-2,10.00,17/03/2025,\\N",
        f"drops/{day(0)}/north.csv": f"{DROP_HEADER}\na,7,Pan,Coast,1,2.50,2025-03-17",
        f"orders/{day(1)}/part-0": "2,7,Pan,\\N,1,10.00,18/03/2025,\\N",
        f"drops/{day(1)}/north.csv": DROP_HEADER,
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    (tmp_path / "feeds").write_text(
        f"--order-inbox={tmp_path}/orders\n--drop-inbox={tmp_path}/drops\n"
    )
    common_args = [day(0), day(1), "--lake", lake.root]

    assert (
        daybook("backfill", *common_args, *warehouse_options, f"@{tmp_path}/feeds")
        == cli.GATE_FAILED
    )
    assert "2025-03-18 (100.00% rejected)" in capsys.readouterr().err

    assert daybook("status", *common_args) == cli.OK
    status = capsys.readouterr().out
    assert (
        "2025-03-17 load complete" in status and "2025-03-18 validate blocked" in status
    )

    assert daybook("reconcile", *common_args, *warehouse_options) == cli.OK
    capsys.readouterr()
    revenue_sql = (
        "SELECT sum(total_revenue) FROM sales_by_region WHERE txn_date >= :as_of - 7"
    )
    assert daybook("sql", revenue_sql, "--as-of", day(1), *warehouse_options) == cli.OK
    assert "22.50" in capsys.readouterr().out

    missing_input_args = [
        "stage",
        "ingest_csv",
        day(2),
        "--lake",
        lake.root,
        *warehouse_options,
        f"@{tmp_path}/feeds",
    ]
    assert (
        daybook(*missing_input_args),
        daybook(*missing_input_args, "--allow-absent"),
    ) == (cli.INPUT_ABSENT, cli.OK)

    assert (
        daybook(
            "query",
            "reports.revenue.channel_mix",
            lake.root,
            "--output",
            tmp_path / "mix",
        )
        == cli.OK
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/mix"), "mysql_revenue", "csv_revenue"
    ) == {(20.0, 2.5): 1}

    assert (
        daybook(
            "export",
            *common_args,
            "--zone",
            "quarantine/mysql",
            "--to",
            tmp_path / "review",
        )
        == cli.OK
    )
    (exported_file,) = tmp_path.glob("review/run_date=2025-03-18/*.csv")
    assert "null_required_field" in exported_file.read_text()


def test_compacts_lake_and_warehouse_partitions_to_one_file(
    daybook, spark, lake, tmp_path
):
    sales_df = make_df(
        spark,
        FACT,
        [make_sale(number, region=f"region {number}") for number in range(12)],
    )
    table = DatePartitionedFolder(
        spark,
        f"{tmp_path}/warehouse/sales_by_region",
        lake.by_region.schema,
        "txn_date",
    )
    targets = {
        lake.fact: (sales_df, ["--zone", "fact", "--lake", lake.root]),
        table: (
            daily_totals(sales_df, "region"),
            ["--table", "sales_by_region", "--warehouse", tmp_path / "warehouse"],
        ),
    }
    for folder, (df, options) in targets.items():
        folder.replace(df.repartition(3), [day(0)], cluster=False)
        rows_before = collect_multiset(folder.read())
        assert len(folder.read().inputFiles()) == 3
        assert daybook("compact", *options, "--database", unique_name("test")) == cli.OK
        assert (len(folder.read().inputFiles()), collect_multiset(folder.read())) == (
            1,
            rows_before,
        )


def test_stages_run_individually_from_jdbc_source(
    daybook, spark, lake, warehouse_options, tmp_path
):
    url = f"jdbc:derby:memory:{unique_name('orders')};create=true"
    # Dummy credentials for this test. Each user sees only their own tables.
    (tmp_path / "login").write_text(
        "# read-only account\nuser = importer\npassword = a=b\n"
    )
    orders_df = make_df(spark, ORDER_SCHEMA, [make_order(1, region=None)]).toDF(
        *map(str.upper, ORDER_SCHEMA.names)
    )
    orders_df.write.jdbc(url, "raw_sales", properties={"user": "importer"})
    job_args = [day(0), "--lake", lake.root, *warehouse_options]
    jdbc_args = ["--jdbc-url", url, "--jdbc-properties", tmp_path / "login"]

    assert daybook("stage", "ingest_mysql", *job_args, *jdbc_args) == cli.OK
    assert daybook("stage", "validate", *job_args) == cli.NOT_READY
    assert daybook("run", *job_args, "--resume") == cli.GATE_FAILED


@pytest.mark.parametrize(
    "arguments",
    [
        "run --lake lake",
        "run 2025-13-01 --lake lake",
        "run 2025-03-17 --lake lake --max-reject-pct 200",
        "stage print 2025-03-17 --lake lake",
        "status 2025-03-18 2025-03-17 --lake lake",
        "backfill 2025-03-17 2025-03-18 --lake lake --jdbc-url jdbc:derby:memory:none",
        "compact --zone fact",
        "query no data",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == cli.WRONG_CALL
