"""Trained classification and caller-supplied extraction models."""

import datetime as dt
import json

import pytest

from shelfdocs.operators import classify, models

AS_OF = dt.datetime(2026, 1, 1)
DOCS = "file_id string, file_name string, relative_path string, doc_type string, text string"


def test_classifier_weighs_only_words_that_vary(spark):
    """Made-up documents with three words, two of which tell the types apart."""
    rows = [("store door", "MAINTENANCE"), ("store fall", "INCIDENT")] * 3
    model = classify.train_classifier(spark.createDataFrame(rows, "text string, doc_type string"))
    # Each word counts in the body and, marked, in the title; "store" is everywhere.
    assert model.stages[-2].numFeatures == 4
    docs = spark.createDataFrame([("a", "store door"), ("b", "fall"), ("c", None)], "file_id string, text string")
    assert dict(classify.classify_with_model(docs, model).collect()) == {"a": "MAINTENANCE", "b": "INCIDENT", "c": "UNKNOWN"}


def test_classifier_learns_from_equal_documents(spark):
    rows = [("store", "INCIDENT")] * 3
    model = classify.train_classifier(spark.createDataFrame(rows, "text string, doc_type string"))
    docs = spark.createDataFrame([("a", "door")], "file_id string, text string")
    assert classify.classify_with_model(docs, model).first()["doc_type"] == "INCIDENT"


def _docs(spark, rows):
    return spark.createDataFrame([(k, f"{k}.pdf", f"{k}_{k}.pdf", doc_type, text) for k, doc_type, text in rows], DOCS)


def test_failing_batches_are_halved():
    calls = []

    def model(doc_type, texts):
        calls.append(len(texts))
        return [{"severity": float("nan") if t == "5" else t} for t in texts if t != "9"]

    answers = models.answer_each(model, "INCIDENT", [str(k) for k in range(64)], size=64)
    assert [k for k, a in enumerate(answers) if isinstance(a, Exception)] == [5, 9]
    assert [json.loads(a)["severity"] for k, a in enumerate(answers) if k not in (5, 9)] == [str(k) for k in range(64) if k not in (5, 9)]
    assert len(calls) < 25


@pytest.mark.parametrize("answer", [None, "text", [1]])
def test_answers_that_are_no_payload_are_errors(answer):
    assert isinstance(models.answer_each(lambda t, texts: [answer], "INCIDENT", ["x"])[0], TypeError)
