"""Tests for data quality checks that cannot be expressed in SQL, verified against brute-force results."""

import re
import unicodedata
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import pytest

from daybook.channels import ORDERS
from daybook.functions.sql import ORDER_INCOMPLETE
from daybook.quality.labels import label_variants, product_name_clusters
from daybook.quality.quarantine import quarantine_audit_sample
from daybook.sources.tables import read_history
from tests.compare import run_sql
from tests.rows import collect_multiset

pytestmark = pytest.mark.parametrize(
    "data_dir", ["odd_dir", "small_dir"], indirect=True
)


def most_frequent_spelling(spellings, counts):
    return min(spellings, key=lambda spelling: (-counts[spelling], spelling))


def within_one_edit(left, right):
    left, right = (name.encode().lower().decode() for name in (left, right))
    prefix_length = len(commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    return left[1:] in (right[1:], right) or left == right[1:]


def test_label_variants(spark, data_dir):
    expected = Counter()
    for column in ("region", "product_name"):
        counts = collect_multiset(read_history(spark, data_dir), column)
        lowercased = {
            text: unicodedata.normalize("NFKC", text).lower() for text in counts
        }
        normalized = {
            text: re.sub("[ \t\n\r]+", " ", lowercased[text]).strip(" ")
            for text in counts
        }
        for text, count in counts.items():
            variants = [
                other for other in counts if normalized[other] == normalized[text]
            ]
            expected[
                column,
                text,
                normalized[text],
                count,
                most_frequent_spelling(variants, counts),
            ] += 1
    assert collect_multiset(label_variants(spark, data_dir)) == expected


def test_product_name_clusters(spark, data_dir):
    counts = collect_multiset(read_history(spark, data_dir), "product_name")
    clusters = {name: {name} for name in counts}
    for left, right in combinations(counts, 2):
        if within_one_edit(left, right):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    expected = Counter(
        (
            name,
            counts[name],
            most_frequent_spelling(cluster, counts),
            len(cluster),
            sum(map(counts.get, cluster)),
        )
        for name, cluster in clusters.items()
    )
    assert collect_multiset(product_name_clusters(spark, data_dir)) == expected


def test_audit_sample_selects_up_to_twenty_source_rows_per_stratum(spark, data_dir):
    incomplete = run_sql(
        data_dir, f"SELECT * FROM raw_sales WHERE {ORDER_INCOMPLETE}"
    ).to_pylist()
    sample = quarantine_audit_sample(spark, data_dir).toArrow().to_pylist()

    def get_stratum(row):
        return row["run_date"], next(
            (name for name in ORDERS.required if row[name] in (None, "")), "region"
        )

    def to_source_multiset(rows):
        return Counter(tuple(row[name] for name in ORDERS.schema.names) for row in rows)

    stratum_sizes = Counter(map(get_stratum, incomplete))
    sample_counts = Counter(
        (row["run_date"], row["missing_field"], row["stratum_rows"]) for row in sample
    )
    assert sample_counts == {
        (*key, size): min(size, 20) for key, size in stratum_sizes.items()
    }
    assert all(
        get_stratum(row) == (row["run_date"], row["missing_field"]) for row in sample
    )
    assert to_source_multiset(sample) <= to_source_multiset(incomplete)
