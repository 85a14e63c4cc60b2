"""Tests for the corpus jobs and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from edgeloom.llm import jobs
from edgeloom.sources.frames import create_small_df
from edgeloom.sources.tables import FolderTables
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    ascii_lower,
    shingles,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, plan_of, query, rows_of, running

DEFINED_BY_SQL = {
    jobs.exact_copies: jobs.EXACT_COPIES_SQL,
    jobs.archived_pages: jobs.ARCHIVED_PAGES_SQL,
    jobs.near_copies: jobs.NEAR_COPIES_SQL,
}


def write_corpus(spark, folder, texts) -> str:
    rows = list(enumerate(texts))
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(n, t, [None, "en"][n % 2], None, None) for n, t in rows],
        ),
        "labels": (
            "doc_id bigint, quality int, toxic int",
            [(n, n % 2, None) for n, _ in rows],
        ),
        "pages": (
            "page_id bigint, url string, html string",
            [(n, None, t) for n, t in rows],
        ),
    }
    dfs = {
        name: create_small_df(spark, data, schema)
        for name, (schema, data) in tables.items()
    }
    FolderTables(spark, str(folder)).create(
        {k: with_clashing_columns(v) for k, v in dfs.items()}
    )
    return str(folder)


@pytest.mark.parametrize("job", DEFINED_BY_SQL)
def test_job_matches_reference_sql(spark, larger_sample, job):
    assert_matches_sql(job(spark, larger_sample), larger_sample, DEFINED_BY_SQL[job])


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "empty"])
def test_every_job_returns_one_row_per_input_row(spark, tmp_path, texts):
    folder = write_corpus(spark, tmp_path, texts)
    with running(spark, [*jobs.ALL_JOBS, corpus_pipeline.run], folder) as futures:
        for job in jobs.ALL_JOBS:
            result_df = futures[job.__name__].result()
            assert [row[0] for row in rows_of(result_df)] == list(
                range(len(texts))
            ), job.__name__
        token_rows = futures["run"].result().collect()
    assert len(token_rows) <= len(texts) / 2 and all(
        row.round_trips for row in token_rows
    )


@pytest.mark.parametrize(
    ("job", "label", "least_accuracy", "least_auc"),
    [
        (jobs.toxicity_scores, "toxic", 0.92, 0.85),
        (jobs.quality_scores, "quality", 0.97, 0.99),
    ],
)
def test_classifier_meets_holdout_accuracy_and_auc(
    spark, larger_sample, job, label, least_accuracy, least_auc
):
    labels = dict(query(larger_sample, f"SELECT doc_id, {label} FROM labels"))
    rows = [
        r
        for r in job(spark, larger_sample).collect()
        if r.held_out and r.doc_id in labels
    ]
    positives, negatives = (
        [r.score for r in rows if labels[r.doc_id] == value] for value in (1, 0)
    )
    assert sum(
        row.predicted == labels[row.doc_id] for row in rows
    ) >= least_accuracy * len(rows)
    assert sum(pos > neg for pos in positives for neg in negatives) >= least_auc * len(
        positives
    ) * len(negatives)


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_scores_ignore_holdout_labels_and_metadata_columns(
    spark, sample, tmp_path, job
):
    tables = FolderTables(spark, sample)
    flip_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - {0}, {0}) AS {0}"
    modified_tables = {
        "documents": tables.read("documents").select("doc_id", "text"),
        "labels": tables.read("labels").selectExpr(
            "doc_id", *map(flip_expr.format, ("toxic", "quality"))
        ),
    }
    FolderTables(spark, str(tmp_path)).create(modified_tables)
    assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, sample))


def test_license_scan_flags_exactly_the_documents_with_notices(spark, larger_sample):
    sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)licensed? |license\\.|rights reserved')"
    findings = jobs.license_findings(spark, larger_sample).collect()
    assert sorted((row.doc_id,) for row in findings if row.license) == sorted(
        query(larger_sample, sql)
    )


@pytest.mark.parametrize("job", [jobs.personal_data, jobs.license_findings])
def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample, job):
    plan = plan_of(job(spark, sample))
    assert not [
        operator for operator in ("Python", "Arrow", "Exchange") if operator in plan
    ]


def test_each_pipeline_stage_retains_expected_documents(spark, larger_sample, tmp_path):
    docs_df = jobs.read_table(spark, larger_sample, "documents")
    schema = docs_df.dtypes
    snapshots = [{row.doc_id: row for row in docs_df.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        stage(spark, docs_df, larger_sample).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        snapshots.append({row.doc_id: row for row in docs_df.collect()})
        assert len(snapshots[-1]) == docs_df.count()
    all_docs, non_toxic, exact_deduped, near_deduped, sampled, tokenized = snapshots
    scores = jobs.toxicity_scores(spark, larger_sample).collect()
    assert non_toxic == {
        row.doc_id: all_docs[row.doc_id] for row in scores if not row.predicted
    }
    assert set(exact_deduped) == set(
        {ascii_lower(non_toxic[key].text): key for key in sorted(non_toxic)}.values()
    )
    shingle_sets = {key: shingles(row.text) for key, row in exact_deduped.items()}
    assert set(near_deduped) == set(brute_force_components(shingle_sets, 0.8).values())
    assert (
        sampled.items() <= near_deduped.items()
        and 0.4 < len(sampled) / len(near_deduped) < 0.6
    )
    assert Counter(row.round_trips for row in tokenized.values()) == {
        True: len(sampled)
    }
