"""Test that the monthly cube is exact on edge cases and that no task holds all subtotals of its input rows."""

import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from daybook.reports import revenue
from daybook.reports.revenue import monthly_cube
from daybook.schemas import FACT
from tests.rows import collect_multiset, day, make_df, get_physical_plan, make_sale


def brute_force_cube(sales):
    """Compute the expected cube rows. A group with a null dimension is added to the subtotal with the same key."""
    groups = defaultdict(list)
    cells = defaultdict(list)
    for row, grouping_mask in product(sales, product([True, False], repeat=3)):
        dimensions = (row["region"], row["product_name"], row["source_channel"])
        month = row["run_date"] and row["run_date"].replace(day=1)
        groups[
            (
                month,
                *(
                    v if included else None
                    for v, included in zip(dimensions, grouping_mask, strict=True)
                ),
            ),
            grouping_mask,
        ].append(row)
    for (cell, _), rows in groups.items():
        cells[cell].append(rows)

    def compute_measures(cell_groups):
        rows = [row for group in cell_groups for row in group]
        amounts = [
            row["quantity"] * row["unit_price"]
            for row in rows
            if row["unit_price"] is not None
        ]
        customer_count = sum(
            len({row["customer_id"] for row in group} - {None}) for group in cell_groups
        )
        return (
            float(sum(amounts)) if amounts else None,
            sum(row["quantity"] for row in rows),
            len(rows),
            customer_count,
        )

    return Counter(
        (*cell, *compute_measures(cell_groups)) for cell, cell_groups in cells.items()
    )


def count_subtotal_partitions(fact_df):
    return int(
        re.search(
            r"block#\w+, (\d+)\), REPARTITION_BY_NUM",
            get_physical_plan(monthly_cube(fact_df)),
        )[1]
    )


CUSTOMERS = [None, -(2**63), -1, 0, 63, 64, 2**16 - 1, 2**16, 2**63 - 1]
VARIED_SALES = [
    make_sale(
        n,
        customer_id=customer,
        region=region,
        product_name=name,
        source_channel=channel,
        run_date=day(n % 3 * 9),
    )
    for n, (customer, region, name, channel) in enumerate(
        product(CUSTOMERS, ["Coast", ""], ["Kettle", "Pan"], ["mysql", "csv"])
    )
    if n % 5
]
SALES_WITH_NULLS = [
    make_sale(0, **{name: None})
    for name in ("region", "product_name", "source_channel", "run_date", "unit_price")
]


@pytest.mark.parametrize(
    "sales",
    [[], VARIED_SALES * 2, VARIED_SALES + SALES_WITH_NULLS],
    ids=["empty", "twice", "nulls"],
)
def test_cube_equals_brute_force(spark, sales):
    assert collect_multiset(
        monthly_cube(make_df(spark, FACT, sales))
    ) == brute_force_cube(sales)


def test_sales_are_preaggregated_and_shuffled_before_cube_expansion(spark):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(monthly_cube(make_df(spark, FACT, VARIED_SALES))),
        re.M,
    )
    scan_stages = re.findall(r"LocalTableScan (.*?) Exchange", " ".join(plan_nodes))
    assert scan_stages and not any(
        re.search("Expand|Generate", stage) for stage in scan_stages
    )


def test_subtotal_partition_count_scales_with_input_size(spark, set_conf, monkeypatch):
    set_conf("spark.sql.shuffle.partitions", "200")
    monkeypatch.setattr(revenue, "CUBE_BYTES_PER_TASK", 1000)
    base_count, scaled_count = (
        count_subtotal_partitions(make_df(spark, FACT, VARIED_SALES * copies))
        for copies in (1, 10)
    )
    assert scaled_count > 8 * base_count


def test_subtotal_partition_count_is_capped_for_unknown_input_size(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "5")
    assert (
        count_subtotal_partitions(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), FACT)
        )
        == 40
    )
