"""Neighbour votes against a plain count, and odd input."""

from __future__ import annotations

import random

import numpy as np
import pytest

from formcast.llm.quality_model import fit_neighbours, score_quality
from tests.llm.texts import SCHEMA, odd_rows, prose


def test_votes_equal_plain_count():
    rng = np.random.default_rng(3)
    width = len(fit_neighbours(np.zeros((0, 0)), np.zeros(0), np.zeros(0)).centre)
    shares = rng.random((60, width)).astype(np.float32)
    labels, ids = rng.integers(0, 2, 60), np.arange(0, 120, 2)
    model = fit_neighbours(shares, labels, ids, dimensions=10, neighbours=7)
    asked, asked_ids = np.concatenate([shares[:20], rng.random((20, width), np.float32)]), np.r_[ids[:20], 1:41:2]
    vectors, known = model.vectors_of(asked), model.vectors_of(shares)
    for vector, doc_id, score in zip(vectors, asked_ids, model.scores(asked, asked_ids)):
        votes = sorted(((max(float(vector @ v), 1e-3) ** 8, float(vector @ v), label) for v, label, i in
                        zip(known, labels, ids) if i != doc_id), key=lambda x: -x[1])[:7]
        assert score == pytest.approx(sum(w * label for w, _, label in votes) / sum(w for w, _, _ in votes), rel=1e-4)


def test_odd_rows_and_empty_tables(spark):
    rows = prose(random.Random(1), 40) + odd_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, None), (None, 1), (901, 1), (77_777, 1)],
                                   "doc_id long, quality int")
    for known in (labels, labels.where("doc_id = 1"), labels.limit(0)):
        scored = score_quality(docs, known).toPandas()
        assert len(scored) == len(rows) and scored.score.between(0, 1).all()
        assert (scored.predicted == (scored.score >= 0.7)).all()
    assert (scored.score == 0.5).all()
    assert score_quality(docs.limit(0), labels).count() == 0
