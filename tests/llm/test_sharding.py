"""Tests for consistent hashing: placement against a sequential reference, shard balance, and resharding."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from daybook.llm.sharding import HashRing, assign_shards, document_shards, write_shards
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_id, make_corpus


def assert_shards_balanced_and_contiguous(rows, n_shards):
    loads = Counter(row.shard for row in rows)
    assert max(loads.values()) - min(loads[shard] for shard in range(n_shards)) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [
        (s, slot) for s in range(n_shards) for slot in range(loads[s])
    ]


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shard_assignment_matches_sequential_reference(spark, slack):
    ring = HashRing(5, virtual_nodes=3)
    keys_df = spark.range(503).withColumn("point", xxhash64("id"))
    capacities = ring.capacities(503, slack)
    loads = Counter()
    expected = {}
    for key, point in keys_df.orderBy("point").collect():
        node = bisect_left(ring.points, point)
        while loads[shard := ring.owners[node % 15]] == capacities[shard]:
            node += 1
        expected[key] = (shard, loads[shard])
        loads[shard] += 1
    assert {
        r.id: (r.shard, r.slot)
        for r in assign_shards(keys_df, "id", ring, slack).collect()
    } == expected


def test_adding_shard_reassigns_near_minimal_fraction_of_keys(spark):
    before, after = (
        collect_by_id(assign_shards(spark.range(20_000), "id", HashRing(n_shards)))
        for n_shards in (8, 9)
    )
    assert_shards_balanced_and_contiguous(list(after.values()), 9)
    assert sum(before[key].shard != after[key].shard for key in before) < 20_000 * (
        1 / 9 + 0.06
    )


def test_preserves_columns_and_balance_with_edge_case_rows_and_hot_key(spark, tmp_path):
    docs_df = make_corpus(
        spark, [*EDGE_CASE_ROWS, (1, "x" * 1_000_000), *[(7, "hot")] * 40]
    ).withColumn("shard", lit("old"))
    assigned_df = assign_shards(docs_df, "doc_id", HashRing(4))
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_shards_balanced_and_contiguous(written_df.collect(), 4)
    assert Counter(written_df.drop("shard", "slot").collect()) == Counter(
        docs_df.drop("shard").collect()
    )


def test_empty_corpus_returns_no_rows(spark):
    assert assign_shards(make_corpus(spark, []), "doc_id", HashRing(8)).collect() == []


def test_manifest_measures_utf8_bytes(spark, tmp_path):
    make_corpus(spark, ["é", None, "123456789"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest = collect_by_id(document_shards(spark, str(tmp_path)))
    assert [manifest[i].size for i in range(3)] == [3, 1, 10]
    assert (manifest[1].text_crc32, manifest[2].text_crc32) == (0, 0xCBF43926)
    assert {(row.law, row.grown_shard) for row in manifest.values()} == {("rows", None)}
    assert_shards_balanced_and_contiguous(list(manifest.values()), 8)
