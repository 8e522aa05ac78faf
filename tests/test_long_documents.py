"""Extraction and payload parsing on text made up to be awkward."""

from pyspark.sql import functions as F

from shelfdocs.functions import payload, text


def test_long_section_and_finding(spark):
    lines = "\n".join(["one more line"] * 100_000)
    docs = spark.createDataFrame([(f"Resolution\n{lines}\n\nNotes\nx", f"FINDINGS\nFinding 1 -- [Major]\n{lines}\nCorrective: none\n")],
                                 "section string, finding string")
    severity, description, action = text.inspection_finding_arrays(F.col("finding"))
    row = docs.select(F.length(text.section_text(F.col("section"), "Resolution")), severity, F.length(description[0]), action).first()
    assert tuple(row) == (1_399_999, ["Major"], 1_399_999, ["none"])


def test_only_whole_json_counts(spark):
    rows = [('{"store_number": "#1"}', "#1"), ('{"store_number": "#1"} xyz', None), ("{'store_number': '#1'}", None),
            ('{"store_number": "#1"}, {}', None), ('{"store_number": ', None), ("", None), (None, None)]
    found = spark.createDataFrame(rows, "t string, expected string").select(
        payload.parse_payload(F.col("t"), "INCIDENT")["store_number"].alias("found"), payload.is_json_object(F.col("t")), "expected").collect()
    assert [r[0] for r in found] == [r[2] for r in found]
    assert [bool(r[1]) for r in found] == [r[2] is not None for r in found]


def test_trigrams_keep_characters_whole(spark):
    row = spark.createDataFrame([("😀abc",)], "t string").select(text.char_trigrams(F.col("t"))).first()
    assert row[0] == ["😀ab", "abc"]
