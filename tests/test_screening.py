"""Tests for row-level validation, quality gate thresholds and channel unification."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from daybook.channels import DROPS, ORDERS
from daybook.operators.gate import QualityGate
from daybook.operators.screening import DuplicatePolicy, ChannelValidation
from daybook.operators.unify import deduplicate_sales, unify_channels
from daybook.schemas import FACT
from daybook.sources.tables import read_table
from tests.rows import (
    DAY,
    collect_multiset,
    day,
    drop,
    make_df,
    make_order,
    get_physical_plan,
    make_sale,
)


def test_null_markers_apply_only_to_orders_region_column(spark):
    orders = [
        make_order(1, region=" null "),
        make_order(2, region="  "),
        make_order(3, product_name="\\N"),
    ]
    drops = [drop("a", region="NULL"), drop("b", cust_id="\\N"), drop("c", item="")]
    assert collect_multiset(
        ChannelValidation(make_df(spark, ORDERS.schema, orders), ORDERS).valid(),
        "order_id",
    ) == {2: 1, 3: 1}
    assert collect_multiset(
        ChannelValidation(make_df(spark, DROPS.schema, drops), DROPS).valid(), "txn_id"
    ) == {"a": 1, "b": 1}


def test_duplicate_check_considers_only_complete_rows_within_a_run_date(spark):
    rows = [
        make_order(1),
        make_order(1, region=None),
        make_order(1, region=None),
        make_order(1, run_date=day(1)),
    ]
    validation = ChannelValidation(make_df(spark, ORDERS.schema, rows), ORDERS)
    assert collect_multiset(validation.valid(), "run_date") == {day(0): 1, day(1): 1}
    assert collect_multiset(validation.rejected(), "reject_reason") == {
        "null_required_field": 2
    }


@pytest.mark.parametrize(
    ("policy", "valid", "rejected"),
    [
        (DuplicatePolicy.ONE_PER_KEY, {9: 1}, {(2, 4): 1}),
        (DuplicatePolicy.KEEP_FIRST, {9: 1, 2: 1}, {(2, 1): 2, (1, 1): 1}),
        (DuplicatePolicy.ALL_COPIES, {9: 1}, {(2, 1): 3, (1, 1): 1}),
    ],
)
def test_duplicate_policies(spark, policy, valid, rejected):
    rows = [
        make_order(1, quantity=1, created_at=None),
        *[make_order(1, quantity=2)] * 3,
        make_order(2, quantity=9),
    ]
    validation = ChannelValidation(make_df(spark, ORDERS.schema, rows), ORDERS, policy)
    assert collect_multiset(validation.valid(), "quantity") == valid
    assert collect_multiset(validation.rejected(), "quantity", "copies") == rejected


def test_valid_rows_are_not_shuffled(spark, odd_dir):
    valid_df = ChannelValidation(
        read_table(spark, odd_dir, "raw_sales"), ORDERS
    ).valid()
    assert "hashpartitioning" not in get_physical_plan(valid_df)


@pytest.mark.parametrize(
    ("limit", "rejected", "total", "verdict"),
    [
        (5, 5, 100, (5.0, True)),
        (5, 6, 100, (6.0, False)),
        (5, 0, 0, (0.0, True)),
        (5, 10**11 + 1, 2 * 10**12, (pytest.approx(5.0), False)),
        (0.7, 7, 1000, (0.7, True)),
    ],
)
def test_quality_gate_fails_only_strictly_above_threshold(
    spark, limit, rejected, total, verdict
):
    columns = QualityGate(limit).verdict(lit(rejected), lit(total))
    assert tuple(spark.range(1).select(*columns).first()) == verdict


def test_quality_gate_rejects_invalid_percentage_threshold():
    with pytest.raises(ValueError):
        QualityGate(500)


def test_unify_corrects_negative_quantities_and_keeps_rows_with_unparseable_values(
    spark,
):
    channel_dfs = {
        ORDERS: make_df(
            spark,
            ORDERS.schema,
            [make_order(1, quantity=-(2**31), order_date="17/03/2025")],
        ),
        DROPS: make_df(
            spark,
            DROPS.schema,
            [drop("1", cust_id="guest", qty="two", txn_date="17/03/2025")],
        ),
    }
    assert collect_multiset(unify_channels(channel_dfs)) == {
        (
            "1",
            7,
            "Kettle",
            "Coast",
            2**31,
            Decimal("10.00"),
            DAY,
            True,
            "mysql",
            DAY,
        ): 1,
        (
            "1",
            None,
            "Kettle",
            "Coast",
            None,
            Decimal("5.00"),
            None,
            None,
            "csv",
            DAY,
        ): 1,
    }


def test_deduplicate_sales_keeps_same_intact_row_regardless_of_input_order(spark):
    duplicate_sales = [
        make_sale(1, customer_id=2, quantity=1),
        make_sale(1, customer_id=1, quantity=5),
    ]
    distinct_sales = [make_sale(1, source_channel="csv"), make_sale(1, run_date=day(1))]
    for rows in (
        duplicate_sales + distinct_sales,
        distinct_sales + duplicate_sales[::-1],
    ):
        deduplicated_df = deduplicate_sales(make_df(spark, FACT, rows))
        assert collect_multiset(deduplicated_df, "customer_id", "quantity") == {
            (2, 1): 1,
            (7, 1): 2,
        }
