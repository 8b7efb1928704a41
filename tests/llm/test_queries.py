"""Tests for the corpus queries on sample data, using reference SQL where available and held-out accuracy otherwise."""

import html
import re
import zlib

import pytest
from pyspark.sql.functions import col

from selvedge.llm import queries
from selvedge.llm.corpus import read_corpus_table
from tests.helpers import assert_matches_sql, collect_sorted_rows, get_reference_sql
from tests.llm.test_simhash import compute_reference_fingerprint


@pytest.fixture
def read(spark, data_dir):
    return lambda table_name: read_corpus_table(spark, data_dir, table_name)


@pytest.mark.parametrize(
    ("query", "unstated"),
    [
        (queries.substring_dedup, []),
        (queries.line_dedup, []),
        (queries.quality_rules, ["kept", "rejected_by"]),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, unstated):
    assert_matches_sql(
        query(spark, data_dir), get_reference_sql(query), data_dir, unstated
    )


def test_fingerprints_are_formatted_as_hex(spark, data_dir, read):
    doc_rows = collect_sorted_rows(read("documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{compute_reference_fingerprint(text) % 2**64:016x}")
        for doc_id, text in doc_rows
    ]
    assert (
        collect_sorted_rows(
            queries.simhash_near_dedup(spark, data_dir), "doc_id", "fingerprint"
        )
        == expected
    )


def test_html_extraction_returns_article_text(spark, data_dir, read):
    def extract_article_text(page):
        article_html = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in collect_sorted_rows(read("pages"), "page_id", "html")
    ]
    assert (
        collect_sorted_rows(queries.html_extraction(spark, data_dir), "page_id", "text")
        == expected
    )


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, data_dir, read
):
    items = [" ".join(row.text.split()) for row in read("benchmark").collect()]
    doc_rows = collect_sorted_rows(read("documents"), "doc_id", "text")
    expected_ids = {
        doc_id
        for doc_id, text in doc_rows
        if any(item in " ".join((text or "").split()) for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_decontamination(spark, data_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= len(doc_rows) // 1000
    )


def test_language_id_held_out_accuracy(spark, data_dir, read):
    rows = (
        queries.language_id(spark, data_dir).join(read("documents"), "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == row.lang
        for row in rows
        if row.held_out and row.lang and row.text
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_detects_license_in_documents_with_license_notice(spark, data_dir, read):
    docs_with_notice = read("documents").where(
        col("text").rlike("(?i)(licensed|released) under|all rights reserved")
    )
    licensed_df = queries.license_scan(spark, data_dir).where("license != 'none'")
    assert (
        collect_sorted_rows(licensed_df, "doc_id")
        == collect_sorted_rows(docs_with_notice, "doc_id")
        != []
    )


def test_toxicity_held_out_accuracy(spark, data_dir, read):
    rows = (
        queries.toxicity(spark, data_dir)
        .join(read("labels"), "doc_id")
        .where("held_out")
        .dropna()
        .collect()
    )
    assert sum(row.predicted == row.toxic for row in rows) >= 0.85 * len(rows)


def test_packing_covers_every_document_with_little_padding(spark, data_dir, read):
    pieces_pdf = queries.harmonic_packing(spark, data_dir).toPandas()
    lengths = pieces_pdf.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert len(lengths) == read("documents").count() and lengths.length.equals(
        lengths.doc_tokens
    )
    assert pieces_pdf.groupby("sequence_id").length.sum().mean() >= 0.97 * 2048
