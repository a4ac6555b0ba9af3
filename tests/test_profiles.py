"""Tests for column profiling on inputs that exceed the per-task value limit."""

import re

import pytest

from daybook.quality import profiles
from tests.rows import collect_multiset, day, get_physical_plan


@pytest.fixture
def notes(spark):
    """Return 1000 rows across two dates, where 40% have ``id`` 0 and ``note`` cycles through five values."""
    return spark.range(1000).selectExpr(
        "if(id < 400, 0, id) AS id",
        "array(NULL, '', ' null ', 'Coast', 'coast')[id % 5] AS note",
        f"DATE '{day(0)}' + int(id % 2) AS run_date",
    )


@pytest.mark.parametrize("probed_rows", [0, 20, 1000])
def test_counts_are_exact_regardless_of_sample_size(notes, monkeypatch, probed_rows):
    monkeypatch.setattr(profiles, "VALUES_PER_TASK", 400)
    monkeypatch.setattr(profiles, "PROBED_ROWS", probed_rows)
    expected = [
        ("id", 500, 0, 301, None, None, None),
        ("note", 500, 100, 4, 100, 100, 6),
    ]
    assert collect_multiset(profiles.profile_columns(notes)) == {
        (day(n), *stats): 1 for n in (0, 1) for stats in expected
    }


def test_partition_count_scales_with_row_count(spark):
    def get_partition_count(row_count):
        df = spark.range(row_count).selectExpr(
            "id", f"DATE '{day(0)}' + int(id % 2) AS run_date"
        )
        return max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(.*, (\d+)\)",
                    get_physical_plan(profiles.profile_columns(df)),
                ),
            )
        )

    assert get_partition_count(4_000_000) == 2 * get_partition_count(2_000_000)
