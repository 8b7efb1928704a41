"""End-to-end tests for the corpus pipeline on a small corpus with one synthetic case per stage."""

import pytest

import corpus_pipeline
from selvedge.llm.corpus import read_corpus_table
from selvedge.sources.scratch import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

FOOTER = "Subscribe to our weekly letter"
BENCHMARK_ITEM = generate_text("item", 25)


@pytest.fixture
def corpus_folder(spark, tmp_path):
    def write_corpus(rows, labels):
        docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        tables = {
            "documents": with_clashing_columns(
                docs, "kept", "kept_text", "contaminated", "original"
            ),
            "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
            "benchmark": spark.createDataFrame(
                [(1, BENCHMARK_ITEM)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus_folder):
    rows = [
        (doc_id, generate_text(doc_id, 40).replace(" ", " | " if doc_id >= 10 else " "))
        for doc_id in range(20)
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 40)}\n{FOOTER}") for doc_id in (30, 31, 32)
    ]
    rows += [
        (40, generate_text("copy", 3000)),
        (41, generate_text("copy", 3000) + " more"),
        (50, f"{generate_text(50, 40)} {BENCHMARK_ITEM}"),
    ]
    corpus_dir = corpus_folder(
        rows + make_edge_case_rows(),
        [(doc_id, int(doc_id < 10)) for doc_id in range(2, 18)],
    )
    docs = read_corpus_table(spark, corpus_dir, "documents")
    schema, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == schema
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    clean_ids = [None, *range(10), 30, 31, 32, 40]
    assert (
        doc_ids_by_stage[0]
        == doc_ids_by_stage[1]
        == [*clean_ids, 41, 50, 903, 904, 904, 905, 905]
    )
    assert doc_ids_by_stage[2:] == [
        [*clean_ids, 50, 903, 904, 905, 905],
        [*clean_ids, 903, 904, 905, 905],
    ]
    assert collect_sorted_rows(docs.filter(docs.text.contains(FOOTER)), "doc_id") == [
        (32,)
    ]
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert set(
        collect_sorted_rows(docs, "kept", "kept_text", "contaminated", "original")
    ) == {("mine",) * 4}
    assert_input_columns_preserved(docs)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert collect_sorted_rows(
        pieces_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_empty_corpus_produces_no_sequences(spark, corpus_folder):
    assert corpus_pipeline.run(spark, corpus_folder([], [])).isEmpty()
