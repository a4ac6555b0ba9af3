"""End-to-end tests for the corpus pipeline on synthetic data. The insults are made-up words."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from daybook.runtime import write_table
from tests.llm.test_toxicity import make_comment, make_labels_df
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_id, make_corpus, count_ids


def write_tables(spark, folder, rows, labels, items):
    docs_df = make_corpus(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = {
        "documents": docs_df,
        "labels": make_labels_df(spark, labels),
        "benchmark": make_corpus(spark, items, "item_id"),
    }
    return [write_table(df, f"{folder}/{name}.parquet") for name, df in tables.items()][
        0
    ]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    labeled_rows = [
        (doc_id, make_comment(doc_id, 120, insults=5 * (doc_id < 30)))
        for doc_id in range(200)
    ]
    shared_passage = make_comment("passage", 60)
    benchmark_item = make_comment("item", 30)
    original_text = labeled_rows[100][1]
    injected_rows = [
        (300, original_text),
        (301, f"{shared_passage}\n{make_comment(301, 90)}"),
        (302, f"{make_comment(302, 90)}\n{shared_passage}"),
        (303, f"{original_text} more"),
        (304, f"{make_comment(304, 90)} {benchmark_item}"),
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(200)]
    docs_df = write_tables(
        spark,
        tmp_path,
        [*labeled_rows, *injected_rows, *EDGE_CASE_ROWS],
        labels,
        [benchmark_item],
    )

    removed_ids, outputs = [], [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            write_table(stage(spark, outputs[-1], str(tmp_path)), f"{tmp_path}/{name}")
        )
        before, after = (count_ids(df.collect()) for df in outputs[-2:])
        assert not after - before
        removed_ids.append(sorted((before - after).elements()))

    assert removed_ids == [list(range(30)), [300], [303, 9004], [304], []]
    assert all(df.dtypes == docs_df.dtypes for df in outputs[:-1])
    deduped_row = collect_by_id(outputs[-2])[302]
    assert (deduped_row.text, deduped_row.n_chars) == (
        make_comment(302, 90),
        len(make_comment(302, 90)),
    )
    assert all(row.round_trip for row in outputs[-1].collect())


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_pipeline_handles_empty_corpus_and_null_text(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == [
        (None, 0, [], True)
    ] * len(rows)
