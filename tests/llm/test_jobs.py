"""The jobs and the pipeline over the landed tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from formcast.llm import jobs

COLUMNS = {
    jobs.near_duplicates: ["doc_id", "fingerprint", "component_id"],
    jobs.token_counts: ["doc_id", "n_tokens", "n_edits", "n_tokens_after"],
    jobs.repeated_bytes: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    jobs.quality_scores: ["doc_id", "held_out", "score", "predicted"],
    jobs.quality_rules: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "removed_chars"],
    jobs.repeated_words: ["doc_id", "n_words", "n_removed", "kept_sha256"],
    jobs.common_lines: ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    jobs.token_files: ["doc_id", "start", "n_tokens", "ids_crc32"],
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda f: f.__name__)
def test_one_row_for_each_document(spark, small_dir, job):
    rows = job(spark, small_dir).toPandas()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").toPandas()
    assert list(rows.columns) == COLUMNS[job]
    assert sorted(rows.doc_id) == sorted(docs.doc_id)


def test_quality_scores_hold_on_held_out_documents(spark, sf_dir):
    scores = jobs.quality_scores(spark, sf_dir).toPandas()
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").toPandas()
    both = scores[scores.held_out].merge(labels, on="doc_id")
    assert len(both) > 50 and (both.predicted == both.quality).mean() > 0.9
    assert scores.score.between(0, 1).all()


def test_pipeline_stages_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for name, step in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stage(step(spark, docs, small_dir), "test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0] and counts[1] < counts[0]
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, small_dir).toPandas()
    assert set(packed.doc_id) == kept
