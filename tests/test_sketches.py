"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from daybook.functions.sql import MONTH_START, SALE_VALUE
from daybook.schemas import FACT
from daybook.sketches.distinct_customers import (
    CustomerSketches,
    approx_rolling_customers,
)
from daybook.sketches.distributions import approx_hot_keys, approx_sale_value_quantiles
from daybook.sketches.loaded_keys import LoadedKeyBloomFilter, approx_reimport_check
from daybook.sources.tables import read_table
from tests.compare import fetch_sql_rows
from tests.rows import collect_multiset, day, make_df, make_sale

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["odd_dir", "medium_dir"], indirect=True
)


@parametrize_data_dirs
def test_rolling_customer_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT day, region, count(DISTINCT customer_id) FILTER (run_date = day), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT run_date AS day, region FROM txn_history) JOIN txn_history USING (region)
        WHERE day - run_date BETWEEN 0 AND 29 GROUP BY day, region
        """,
    )
    estimates = approx_rolling_customers(spark, data_dir).collect()
    for estimate, exact in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_sketches_support_arbitrary_date_ranges(spark, tmp_path):
    visits = [(1, 0), (1, 1), (2, 1), (None, 2), (3, 3)]
    fact_df = make_df(
        spark,
        FACT,
        [
            make_sale(1, customer_id=customer_id, run_date=day(offset))
            for customer_id, offset in visits
        ],
    )
    sketches = CustomerSketches(spark, str(tmp_path))
    sketches.summarize(fact_df, [day(offset) for offset in range(4)])
    assert collect_multiset(sketches.between(day(0), day(2))) == {("Coast", 2): 1}
    assert collect_multiset(sketches.between(day(2), day(2))) == {("Coast", 0): 1}


@parametrize_data_dirs
def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        f"""
        SELECT {MONTH_START}, region, list({SALE_VALUE}) FROM txn_history
        WHERE {SALE_VALUE} IS NOT NULL GROUP BY ALL
        """,
    )
    quantile_rows = approx_sale_value_quantiles(spark, data_dir).collect()
    for row, (month, region, decimals) in zip(
        sorted(quantile_rows), sorted(groups), strict=True
    ):
        values = sorted(map(float, decimals))
        assert row[:3] == (month, region, len(values))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)


@parametrize_data_dirs
def test_hot_keys_match_exact_frequent_values(spark, data_dir):
    expected = {}
    for column in ("order_id", "customer_id", "product_name"):
        counts = collect_multiset(
            read_table(spark, data_dir, "raw_sales").select(column).dropna()
        )
        total = counts.total()
        expected |= {
            (column, str(key), n, total): 1
            for key, n in counts.items()
            if n * 1000 >= total
        }
    assert collect_multiset(approx_hot_keys(spark, data_dir)) == expected


@parametrize_data_dirs
def test_reimport_check_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT *, (source_channel, txn_id) IN (SELECT (source_channel, txn_id) FROM txn_history)
        FROM (
            SELECT 'mysql' AS source_channel, order_id::VARCHAR AS txn_id FROM raw_sales
            UNION SELECT 'csv', txn_id FROM csv_drop
        ) WHERE txn_id != ''
        """,
    )
    pairs = list(
        zip(
            sorted(approx_reimport_check(spark, data_dir).collect()),
            sorted(exact_rows),
            strict=True,
        )
    )
    assert all(
        estimate[:2] == exact[:2] and estimate.maybe_loaded >= exact[2]
        for estimate, exact in pairs
    )
    new_key_flags = [estimate.maybe_loaded for estimate, exact in pairs if not exact[2]]
    assert sum(new_key_flags) <= 0.01 * len(new_key_flags) + 5


def test_bloom_filter_uses_about_two_bytes_per_key(spark, tmp_path):
    keys_df = spark.range(200_000).selectExpr(
        "md5(string(id)) AS txn_id", "'csv' AS source_channel"
    )
    LoadedKeyBloomFilter(spark, str(tmp_path)).build(keys_df)
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).glob("*.parquet"))
        < 2.5 * 200_000
    )
