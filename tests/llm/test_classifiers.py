"""Held-out accuracy of the quality and toxicity models on the small tables."""

from __future__ import annotations

import os

import numpy as np
from corpora import ODD

from roadlake.llm.boosting import fit_trees
from roadlake.llm.quality import document_quality, fit_quality, score_quality
from roadlake.llm.toxicity import document_toxicity, learn_severity, score_severity


def _labelled(scores, spark, base):
    return scores.join(spark.read.parquet(os.path.join(base, "labels.parquet")).withColumnRenamed("toxic", "is_toxic"),
                       "doc_id").toPandas()


def test_trees_learn_a_rule():
    draw = np.random.default_rng(1)
    rows = draw.random((4000, 3))
    labels = ((rows[:, 0] > 0.6) ^ (rows[:, 2] > 0.3)).astype(float)
    model = fit_trees(rows[:3000], labels[:3000])
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_quality_on_documents_never_learned_from(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = _labelled(document_quality(spark, base), spark, base)
    own = found[found.held_out]
    assert (own.predicted == own.quality).mean() > 0.95


def test_toxicity_on_labelled_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = _labelled(document_toxicity(spark, base), spark, base)
    marked = found.is_toxic == 1
    assert found.toxic[marked].mean() > 0.75 and found.toxic[~marked].mean() < 0.02
    assert found.severity[found.grade == 3].mean() > found.severity[found.grade == 1].mean()


def test_odd_rows_get_scores(spark, documents):
    docs = documents(*ODD)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}
    assert {r.severity for r in score_severity(docs, learn_severity(docs, none)).collect()} == {0.0}
    assert score_quality(docs, fit_quality(docs, none)).count() == len(ODD)
