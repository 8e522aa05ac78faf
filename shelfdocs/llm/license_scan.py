"""Recognise licences by their sentences.

Texts are cut into sentences, which are normalised and looked up among known licence
sentences. What remains of a text is a short sequence of sentence identifiers, and a
licence is recognised where its own sequence occurs in it, in order, other sentences
between them or not.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

#: Known sentences by identifier, as they read after cutting and normalisation: lower case,
#: letters and digits alone, single spaces. Colons, semicolons and "v." end a sentence too.
SENTENCES: dict[str, str] = {
    # Notices that name a licence
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-notice-the": "licensed under the apache license version 2 0 the license",
    "mit-notice": "released under the mit license",
    "mit-notice-licensed": "licensed under the mit license",
    "mit-title": "the mit license",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-licensed": "licensed under the gnu general public license version 3",
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "gpl2-licensed": "licensed under the gnu general public license version 2",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc0-notice": "licensed under cc0 1 0",
    "bsd-notice": "licensed under the bsd license",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v",
    "mpl-notice-version": "this source code form is subject to the terms of the mozilla public license v 2 0",
    # The Apache header
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the "
                    "license is distributed on an as is basis without warranties or conditions of any kind either "
                    "express or implied",
    # The GPL header, with a semicolon, a colon or a comma after "free software" and "Foundation"
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                 "published by the free software foundation",
    "gpl3-version": "either version 3 of the license or at your option any later version",
    "gpl2-version": "either version 2 of the license or at your option any later version",
    "gpl3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation either version 3 of the license or at your option any "
                  "later version",
    "gpl2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation either version 2 of the license or at your option any "
                  "later version",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                "general public license as published by the free software foundation either version 3 of the "
                "license or at your option any later version",
    "gpl-free-2": "this program is free software you can redistribute it and or modify it under the terms of the "
                  "gnu general public license as published by the free software foundation either version 2 of the "
                  "license or at your option any later version",
    # The MIT text
    "permission-conditions": "the above copyright notice and this permission notice shall be included in all copies "
                             "or substantial portions of the software",
    "permission-as-is": "the software is provided as is without warranty of any kind express or implied including "
                        "but not limited to the warranties of merchantability fitness for a particular purpose and "
                        "noninfringement",
    # The ISC text
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in "
                 "all copies",
    # The BSD text
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions "
                  "and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution",
}

#: Licences and the sentences they take, in order. Earlier rules come first in a result.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0", ("apache-notice-the", "apache-compliance", "apache-as-is")),
    ("Apache-2.0", ("apache-compliance", "apache-copy", "apache-as-is")),
    ("GPL-3.0-or-later", ("gpl3-terms",)),
    ("GPL-3.0-or-later", ("gpl-terms", "gpl3-version")),
    ("GPL-2.0-or-later", ("gpl2-terms",)),
    ("GPL-2.0-or-later", ("gpl-terms", "gpl2-version")),
    ("MIT", ("permission-conditions", "permission-as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice-the",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("MIT", ("mit-title",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl-free-2",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0", ("gpl3-licensed",)),
    ("GPL-2.0", ("gpl2-notice",)),
    ("GPL-2.0", ("gpl2-licensed",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("MPL-2.0", ("mpl-notice-version",)),
    ("BSD", ("bsd-notice",)),
)

#: The ends of sentences: closing marks before white space, and the ends of lines or paragraphs.
#: A line of comment marks alone ends a paragraph as an empty one does; the character U+0001 ends both.
_SENTENCE_END = r"[.!?:;]+(?=[\s\"')*/#]|$)|[\n\x01]"
_PARAGRAPH_SENTENCE_END = r"[.!?:;]+(?=[\s\"')*/#]|$)|\n[\s*/#]*\n|\x01"


def sentence_ids(text: Column, sentences: dict[str, str], ends: str) -> Column:
    """Identifiers of the known sentences of a text, in order and with repeats."""
    known = F.create_map(*(F.lit(x) for key, words in sentences.items() for x in (words, key)))
    # Most sentences begin like no known one: they go before the rest is normalised.
    starts = sorted({"[^a-z0-9]++".join(map(re.escape, words.split(" ")[:2])) for words in sentences.values()})
    begins_known = f"^[^a-z0-9]*+(?:{'|'.join(starts)})(?![a-z0-9])"
    likely = F.filter(F.split(F.lower(text), ends), lambda sentence: sentence.rlike(begins_known))
    normal = F.transform(likely, lambda sentence: F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " ")))
    return F.array_compact(F.transform(normal, lambda sentence: F.element_at(known, sentence)))


def matches(ids: Column, sequence: tuple[str, ...]) -> Column:
    """Whether identifiers occur in this order, others between them or not."""
    if len(sequence) == 1:
        return F.array_contains(ids, sequence[0])
    wanted = F.array(*map(F.lit, sequence))
    met = F.aggregate(ids, F.lit(0), lambda n, found: F.when(found == F.get(wanted, n), n + 1).otherwise(n))
    return met == len(sequence)


def scan_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences found in each document.

    Returns ``doc_id, sentences, licences``: identifiers of the known sentences, each at its
    first place, and the licences whose rule they meet, in the order of the rules and without
    repeats. Sentences may take a line of their own or run over several. Null and empty texts
    have neither; repeated rows give repeated results; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_line, by_paragraph = (sentence_ids(text, sentences, e) for e in (_SENTENCE_END, _PARAGRAPH_SENTENCE_END))
    found = docs.select(F.col(id_col).alias("doc_id"), by_line.alias("by_line"), by_paragraph.alias("by_paragraph"))
    licences = F.array_distinct(F.array_compact(F.array(*(
        F.when(matches(F.col("by_line"), ids) | matches(F.col("by_paragraph"), ids), F.lit(name))
        for name, ids in rules))))
    return found.select(
        "doc_id", F.array_union("by_line", "by_paragraph").alias("sentences"),
        F.when(F.size("by_line") + F.size("by_paragraph") > 0, licences)
        .otherwise(F.array().cast("array<string>")).alias("licences"))
