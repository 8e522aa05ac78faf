"""Operators on small made-up tables with odd rows, against brute force and exact results."""

import os
import random
import time
import zlib

import pytest
import xxhash
from pyspark.sql import Observation, functions as F

from shelfdocs.llm import (decontamination, license_scan, mixing, quality_classifier, quality_rules, simhash,
                           token_files, toxicity)
from shelfdocs.llm.tables import on_workers

SCHEMA = "doc_id long, text string, source string, size string, copies int"


def _text(seed, n):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    found = [(k, _text(k, 5 + 7 * k), f"s{k % 3}", "clash", 1) for k in range(60)]
    found += [(100 + k, _text(50, 355) + " tail" * (k % 2), None, None, None) for k in range(12)]
    found += [(200, "JUNK!! " * 400, "s0", None, None), (201, "# % & $ | # %", "s1", None, None)]
    return found + [(300, None, "s1", None, None), (301, "", "s1", None, None), (302, " \n\t", "s2", None, None),
                    (None, "text without an id", "s2", None, None), (5, _text(5, 40), "s2", "clash", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_fingerprint_matches_its_definition():
    text = "The Cat\tsat on the  mat and the cat SAT on it"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == expected
    assert simhash.fingerprint("one Two") % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_near_duplicates_equal_brute_force(docs):
    found = simhash.near_duplicates(docs).where("doc_id is not null").collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    component = {}
    for start in sorted(prints):
        queue = [] if start in component else [start]
        while queue:
            k = queue.pop()
            component[k] = start
            queue += [o for o in prints if o not in component and (prints[o] ^ prints[k]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in found} == component
    kept = simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and None in ids and set(ids) - {None} == set(component.values())
    assert len(ids) == len(set(ids))


def test_links_found_for_any_four_bits(spark):
    draw = random.Random(4)
    prints = [draw.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), 4)) for p in prints]
    nodes = spark.createDataFrame([(k, p - 2**64 if p >> 63 else p) for k, p in enumerate(prints)], "node long, print long")
    keys = on_workers(nodes).select("node", "print", F.explode(simhash._variants(F.col("print"), 4)).alias("k")).select(
        "k.*", "node", "print").repartition("bit", "rest").sortWithinPartitions("bit", "rest", "print")
    links = {tuple(sorted(r)) for r in keys.mapInPandas(simhash._links(4), "a long, b long").collect()}
    assert {(k, k + 40) for k in range(40)} <= links


def test_mixing_meets_targets_and_repeats(docs):
    found = mixing.mix_sources(docs)
    rows = sorted(map(tuple, found.collect()), key=repr)
    assert rows == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()), key=repr)
    assert len(rows) == docs.count()
    sources = {}
    for _, size, source_size, source, target, copies, taken in rows:
        assert taken == size * copies and 0 <= copies <= 2
        total = sources.setdefault(source, [source_size, target, 0])
        total[2] += taken
    assert abs(sum(t for _, t, _ in sources.values()) - 1.5 * sum(s for s, *_ in sources.values())) < 1
    assert all(abs(taken - target) <= 500 and target <= 2 * size for size, target, taken in sources.values())
    copied = mixing.take_copies(docs, found)
    assert copied.columns == docs.columns and copied.count() == sum(r[5] for r in rows)


def test_decontamination_finds_changed_items(spark, docs):
    item = _text(7, 40).split()
    changed = item[:10] + ["new"] + item[11:25] + item[26:]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, _text(999, 30)), (3, None), (4, "")], "item_id long, text string")
    extra = spark.createDataFrame([(900, _text(1000, 50) + " " + " ".join(changed) + " end", None, None, None)], SCHEMA)
    everything = docs.union(extra)
    found = {tuple(r)[:4] for r in decontamination.contaminated(everything, bench).collect()}
    assert (900, 1, 2, 40) in found and {d for d, *_ in found} == {7, 900}
    assert decontamination.remove_contaminated(everything, bench).count() == everything.count() - 2


def test_edit_distance_equals_table():
    draw = random.Random(2)
    for _ in range(200):
        p, t = ([draw.randrange(4) for _ in range(draw.randrange(1, 12))] for _ in range(2))
        row = [0] * (len(t) + 1)
        for k, x in enumerate(p):
            above, row = row, [k + 1]
            for j, y in enumerate(t):
                row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
        import numpy as np
        assert decontamination.edit_distance_within(np.array(p), np.array(t))[0] == min(row)


def test_token_files_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_files.tokenise_and_verify(docs).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    start, expected = 0, {}
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.setdefault(doc_id, set()).add((len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
    for r in found:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in expected[r.doc_id]
        start += r.n_tokens


def test_licences(spark):
    mit = ("The above copyright notice and this permission notice shall be included in\nall copies or substantial "
           "portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR "
           "IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,\nFITNESS FOR A PARTICULAR PURPOSE "
           "AND NONINFRINGEMENT.")
    texts = [(1, mit, ["MIT"]), (2, "Words.\nLicensed under the Apache License, Version 2.0.\nMore", ["Apache-2.0"]),
             (3, "A licence is a paper.", []), (4, None, []), (5, "", []),
             (6, "Released under the MIT License. Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
             # The last sentence also stands before the whole text.
             (7, mit.split("\n\n")[1] + "\n\n" + mit, ["MIT"]), (8, "\n\n".join(mit.split("\n\n")[::-1]), [])]
    found = license_scan.scan_licences(spark.createDataFrame(texts, "doc_id long, text string, licences array<string>"))
    assert {r.doc_id: r.licences for r in found.collect()} == {k: names for k, _, names in texts}


def test_licence_headers_as_published(spark):
    gpl = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General "
           "Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your "
           "option) any later version.\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY "
           "WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n"
           "GNU General Public License for more details.")
    headers = {
        "GPL-3.0-or-later": gpl.format(":", ",", 3), "GPL-2.0-or-later": gpl.format(";", ";", 2),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the "
                   "MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in "
                      "compliance with the License.\nYou may obtain a copy of the License at\n\n    "
                      "http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law or agreed to in "
                      "writing, software\ndistributed under the License is distributed on an \"AS IS\" BASIS,\nWITHOUT "
                      "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is "
               "hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
                        "provided that the following conditions are met:\n\n1. Redistributions of source code must retain "
                        "the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. "
                        "Redistributions in binary form must reproduce the above copyright notice,\n   this list of "
                        "conditions and the following disclaimer in the documentation\n   and/or other materials provided "
                        "with the distribution."}
    comment = lambda text: "/*\n * Copyright (C) 2020 A. Writer\n *\n * " + text.replace("\n", "\n * ") + "\n */\nint x;"
    rows = [(name, form(text)) for name, text in headers.items() for form in (str, comment)]
    found = license_scan.scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == 12 and all(r.licences == [r.doc_id] for r in found), found


def test_licence_sentences_with_marks_around_their_first_words(spark):
    rows = [("** \"Licensed\" -- (under) the MIT license **", ["mit-notice-licensed"]), ("\u2014" * 9000, []),
            ("Licensed underneath the MIT license", []), ("x\x01The MIT License\x01x. The, MIT\nLicense", ["mit-title"] * 2)]
    found = license_scan.scan_licences(spark.createDataFrame(rows, "text string, ids array<string>"), id_col="ids").collect()
    assert all(r.sentences == sorted(set(r.doc_id)) for r in found), found


def test_licence_scan_costs_little_more_than_cutting_sentences(spark):
    """Made-up prose without licences: its sentences need not be normalised."""
    docs = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), F.lit(
        "".join(_text(k, 12) + (".\n" if k % 3 else ", as is. ") for k in range(800))).alias("text")).localCheckpoint()
    ends = (license_scan._SENTENCE_END, license_scan._PARAGRAPH_SENTENCE_END)
    cut = docs.select(*(F.size(F.split(F.lower("text"), end)) for end in ends))

    def seconds(table):
        start = time.perf_counter()
        table.write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    scanned = license_scan.scan_licences(docs)
    assert min(seconds(scanned) for _ in range(4)) < 3 * min(seconds(cut) for _ in range(4))


def test_learned_judges_on_held_out_rows(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    score = quality_classifier.train_quality_classifier(docs)
    right = score(docs).select("doc_id", "quality").join(labels.withColumnRenamed("quality", "label"), "doc_id")
    assert right.select(F.avg(((F.col("quality") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0] > 0.95
    judged = quality_rules.apply_quality_rules(docs, labels.where("doc_id % 2 = 0")).join(labels, "doc_id")
    judged = judged.where("doc_id % 2 = 1 and n_words >= 10")
    assert judged.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.93
    scored = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out")
    assert scored.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_quality_scores_in_a_session_with_observed_metrics(spark, docs):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert quality_classifier.train_quality_classifier(docs)(docs).where("quality between 0 and 1").count() == docs.count()


def test_lexicon_learns_from_short_texts(spark):
    """Texts of two made-up words; the toxic ones hold one of three made-up insults."""
    insults = ["zorgblat", "quimfer", "drubnok"]
    rows = [(f"{insults[k % 3] if k % 2 else f'plain{k % 7}'} word{k}", k % 2) for k in range(600)]
    lexicon = toxicity.learn_lexicon(on_workers(spark.createDataFrame(rows, "text string, toxic int")))
    assert all(any(word.startswith(stem) for stem in lexicon) for word in insults)
    assert not any(stem.startswith("plain") for stem in lexicon)


def test_folders_in_the_schemes_that_spark_uses():
    where, path = token_files.open_folder("s3a://bucket/tokens?region=us-east-1")
    assert (where.type_name, path) == ("s3", "bucket/tokens")


def test_odd_rows_and_empty_tables(spark, docs):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(1, None, None), (None, 0, 1), (2, 1, 0)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    for table in (docs, empty):
        n = table.count()
        scored = quality_classifier.train_quality_classifier(table)(table)
        assert scored.count() == n and scored.columns == [*docs.columns, "quality"]
        assert quality_rules.apply_quality_rules(table, labels).count() == n
        assert toxicity.score_toxicity(table, labels).count() == n
        assert decontamination.contaminated(table, bench).count() == 0
    for operator in (simhash.near_duplicates, mixing.mix_sources, token_files.tokenise_and_verify,
                     license_scan.scan_licences):
        assert operator(empty).count() == 0
