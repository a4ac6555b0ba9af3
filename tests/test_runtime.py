"""Tests for shared checkpoint storage, concurrent actions and schema conformance."""

from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from daybook.runtime import (
    run_concurrently,
    conform_to_schema,
    materialize,
    shared_folder,
)
from daybook.schemas import LONG, STRING, build_schema


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_concurrent_actions_do_not_share_job_properties(spark):
    barrier = Barrier(2)

    def set_and_get_property(value):
        spark.sparkContext.setLocalProperty("owner", value)
        barrier.wait(timeout=60)
        return spark.sparkContext.getLocalProperty("owner")

    assert run_concurrently(
        [lambda: set_and_get_property("one"), lambda: set_and_get_property("two")]
    ) == ["one", "two"]


def test_action_error_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently([lambda: 1 / 0, lambda: counts.append(spark.range(5).count())])
    assert counts == [5]


def test_conform_to_schema_casts_by_name_and_fails_on_missing_column(spark):
    df = spark.range(1).selectExpr("'extra' AS note", "id")
    assert conform_to_schema(df, build_schema(id=STRING)).dtypes == [("id", "string")]
    with pytest.raises(AnalysisException):
        conform_to_schema(df, build_schema(absent=LONG))
