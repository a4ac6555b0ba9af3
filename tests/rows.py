"""Test row builders. Each returns a valid default row whose fields a test can override."""

import re
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from daybook.runtime import small_frame

DAY = date(2025, 3, 17)
NOON = datetime(2025, 3, 17, 12, tzinfo=timezone.utc)
DROP_HEADER = "txn_id,cust_id,item,region,qty,price,txn_date"


def day(offset):
    return DAY + timedelta(offset)


def make_order(order_id, **changes):
    return {
        "order_id": order_id,
        "customer_id": 7,
        "product_name": "Kettle",
        "region": "Coast",
        "quantity": 2,
        "unit_price": Decimal("10.00"),
        "order_date": "2025-03-17",
        "created_at": NOON,
        "run_date": DAY,
    } | changes


def drop(txn_id, **changes):
    return {
        "txn_id": txn_id,
        "cust_id": "7",
        "item": "Kettle",
        "region": "Coast",
        "qty": "1",
        "price": "5.00",
        "txn_date": "2025-03-17",
        "run_date": DAY,
    } | changes


def make_sale(txn_id, **changes):
    return {
        "txn_id": str(txn_id),
        "customer_id": 7,
        "product_name": "Kettle",
        "region": "Coast",
        "quantity": 1,
        "unit_price": Decimal("10.00"),
        "txn_date": DAY,
        "was_negative_qty": False,
        "source_channel": "mysql",
        "run_date": DAY,
    } | changes


def make_attempt(task_id, state, **changes):
    return {
        "dag_id": "chain",
        "run_id": "nightly",
        "run_date": DAY,
        "task_id": task_id,
        "try_number": 1,
        "state": state,
        "start_date": NOON,
        "end_date": NOON + timedelta(seconds=30),
    } | changes


def make_df(spark, schema, rows):
    """Create a DataFrame from a list of dicts."""
    return small_frame(
        spark, [tuple(row[name] for name in schema.names) for row in rows], schema
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame into a multiset of tuples, or of scalars for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def get_physical_plan(df):
    """Return the physical plan as printed by ``explain`` in formatted mode."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(plans, *columns):
    """Count the shuffles in ``plans`` whose input includes all of ``columns``."""
    shuffle_inputs = [
        match
        for plan in plans
        for match in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", names)) for names in shuffle_inputs
    )
