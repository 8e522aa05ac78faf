"""The Spark extraction rules agree with a line-by-line reading on every staged file."""

import pytest

import text_reference as ref
from shelfdocs.operators import classify
from shelfdocs.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf_mid", "sf_odd"])
def staged(request, spark):
    root = request.getfixturevalue(request.param)
    df = Tables(spark, root).staged_files
    texts = {}
    for row in df.select("path", "content").collect():
        text, _ = ref.decode(bytes(row.content) if row.content is not None else None)
        texts[row.path] = text
    return df, texts


def test_classification_matches_reference(staged):
    df, texts = staged
    got = {r.path: (r.classify_label, r.doc_type) for r in classify.classify_documents(df).collect()}
    expected = {p: (ref.label(ref.title(t)), ref.doc_type(t)) for p, t in texts.items()}
    assert got == expected
