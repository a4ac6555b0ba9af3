"""Tests for database imports, inbox file parsing and ingestion into the landing zone."""

import os
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from daybook.channels import DROPS, ORDERS
from daybook.runtime import small_frame
from daybook.schemas import DROP_LINE
from daybook.sources.deliveries import land_deliveries, read_landed_deliveries
from daybook.sources.feeds import InboxFeed
from daybook.sources.tables import read_history
from daybook.sources.text_files import read_inbox
from tests.rows import DAY, DROP_HEADER, NOON, collect_multiset, day, make_order

# Covers key skew (real IDs far from a frequent placeholder), null IDs, and strings that exports would corrupt.
TABLE_ROWS = [
    *(make_order(2**40 + i) for i in range(60)),
    *(make_order(0, customer_id=i) for i in range(45)),
    *(make_order(0, created_at=NOON + timedelta(minutes=i)) for i in range(90)),
    *(make_order(0, created_at=None, unit_price=Decimal(i)) for i in range(-30, 60)),
    *(make_order(None, customer_id=i) for i in range(25)),
    *(
        make_order(-(2**63), product_name=name)
        for name in (None, "", "\\N", ' "Pan", large ', "\U0001f375")
    ),
]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 1000)
    ]
    for run_date in (day(0), day(1)):
        (tmp_path / str(run_date)).mkdir()
        (tmp_path / str(run_date) / "a+b 100%.csv").write_bytes(
            "\r\n".join(lines).encode()
        )
    actual = collect_multiset(
        read_inbox(spark, str(tmp_path), [day(0)]).drop("received_at")
    )
    assert actual == Counter(
        ("a+b 100%.csv", day(0), *numbered_line)
        for numbered_line in enumerate(lines, 1)
    )


def test_unparseable_lines_are_quarantined_with_location_and_raw_text(lake, tmp_path):
    folder = tmp_path / "inbox" / str(DAY)
    folder.mkdir(parents=True)
    # The unescaped quote and the reordered header are synthetic test cases.
    valid_line = 'a,1,"Pan, large",Coast,1,2.50,'
    malformed_line = 'b,1,12" plate,Coast,1,2.50,'
    (folder / "north.csv").write_text(
        f"{DROP_HEADER}\n{valid_line}\n{malformed_line}\n", encoding="utf-8-sig"
    )
    (folder / "south.csv").write_text(
        f"{DROP_HEADER.replace('qty,price', 'price,qty')}\n{valid_line}\n"
    )
    InboxFeed(DROPS, str(folder.parent)).land(lake, [DAY])
    assert collect_multiset(lake.landing[DROPS].read(), "item", "txn_date") == {
        ("Pan, large", None): 1
    }
    assert collect_multiset(
        lake.unreadable[DROPS].read(), "file_name", "line_no", "line", "status"
    ) == {
        ("north.csv", 3, malformed_line, "malformed"): 1,
        ("south.csv", 2, valid_line, "bad_header"): 1,
    }


def test_empty_or_missing_inbox_preserves_landed_partition(lake, tmp_path):
    (tmp_path / "full" / str(DAY)).mkdir(parents=True)
    (tmp_path / "full" / str(DAY) / "part-0").write_text(
        "1,7,Pan,Coast,2,10.00,2025-03-17,"
    )
    (tmp_path / "cleared").mkdir()
    for inbox in ("full", "cleared"):
        InboxFeed(ORDERS, f"{tmp_path}/{inbox}").land(lake, [DAY])
    with pytest.raises(FileNotFoundError):
        InboxFeed(ORDERS, f"{tmp_path}/mistyped").land(lake, [DAY])
    assert collect_multiset(lake.landing[ORDERS].read(), "order_id") == {1: 1}


def test_empty_redelivery_removes_rows_landed_from_that_file(lake, tmp_path):
    folder = tmp_path / "inbox" / str(DAY)
    feed = InboxFeed(DROPS, str(tmp_path / "inbox"))
    folder.mkdir(parents=True)

    def deliver_and_get_txn_ids(file_name, mtime, text):
        (folder / file_name).write_text(text)
        os.utime(folder / file_name, (mtime, mtime))
        feed.land(lake, [DAY])
        return set(collect_multiset(lake.landing[DROPS].read(), "txn_id"))

    north_csv, south_csv = (
        f"{DROP_HEADER}\n{txn_id},1,Pan,Coast,1,2.50," for txn_id in "ns"
    )
    assert deliver_and_get_txn_ids("north.csv", 100, north_csv) == {"n"}
    assert deliver_and_get_txn_ids("north.csv", 200, "") == set()
    (folder / "south.csv").write_text(south_csv)
    assert deliver_and_get_txn_ids("north.csv", 100, north_csv) == {"s"}


def test_every_delivered_file_is_landed_or_reported(lake, tmp_path):
    folder = tmp_path / "in box" / str(DAY)
    file_names = [
        "north.csv",
        "late/north.csv",
        f"{day(1)}/_shop=1.csv",
        "_south.csv",
        ".part/west.csv",
    ]
    for file_name in file_names:
        (folder / file_name).parent.mkdir(parents=True, exist_ok=True)
        (folder / file_name).write_text(
            f"{DROP_HEADER}\n{file_name},1,Pan,Coast,1,2.50,"
        )
    (folder / "_SUCCESS").touch()
    # The second path simulates an inbox that has been cleared.
    for inbox in (folder.parent, folder / "late"):
        InboxFeed(DROPS, str(inbox)).land(lake, [DAY])
        assert collect_multiset(lake.landing[DROPS].read(), "txn_id") == Counter(
            file_names[:3]
        )
        assert collect_multiset(lake.receipts.read(), "file_name") == Counter(
            file_names[:3]
        )
        reported = collect_multiset(
            lake.unreadable[DROPS].read(), "file_name", "status"
        )
        assert reported == {
            (file_name, "hidden_file"): 1 for file_name in file_names[3:]
        }


def test_latest_delivery_is_used_regardless_of_ingestion_order(spark, lake):
    def make_delivery_df(file_name, hours_late, *lines):
        received_at = NOON + timedelta(hours=hours_late)
        return small_frame(
            spark,
            [
                (file_name, DAY, received_at, *numbered_line)
                for numbered_line in enumerate(lines, 1)
            ],
            DROP_LINE,
        )

    latest_df = make_delivery_df("north", 5, "late")
    for lines_df in (
        make_delivery_df("south", 0, "other").union(latest_df),
        make_delivery_df("north", 0, "early", "longer"),
        latest_df,
    ):
        land_deliveries(lake, lines_df, [DAY])
    assert collect_multiset(read_landed_deliveries(lake), "line", "deliveries") == {
        ("late", 2): 1,
        ("other", 1): 1,
    }


def test_missing_table_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_history(spark, str(tmp_path))
