"""Column expressions that read the store-operations document layouts.

Documents are plain text. Lines end at LF; a trailing CR is dropped. Header fields
are ``Label: value`` lines, a section is a title line followed by non-blank lines up
to a blank line. Every rule here is a built-in Spark expression (regular
expressions with ``(?d)`` so that only LF ends a line), so extraction runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace other than the line feed, so patterns never cross a line end.
_HS = r"[^\S\n]"
# Patterns repeat whole lines possessively (``*+``): lines never need to be given back, and
# a greedy repeat would take a stack frame for each line of a long section.


def _lit(value: str) -> Column:
    return F.lit(value)


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space (including CR) from both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def nullif_empty(col: Column) -> Column:
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def title_line(text: Column) -> Column:
    """First non-blank line of the text, trimmed; NULL for NULL or blank text."""
    first = F.regexp_extract(text, r"(?sU)^\s*([^\n]*)", 1)
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(nullif_empty(strip_ws(first)))


def label_value(text: Column, label: str) -> Column:
    """Text after ``Label:`` on the first line starting with it, trimmed; else NULL."""
    pattern = rf"(?md)^{re.escape(label)}:([^\n]*)"
    found = F.regexp_extract(text, pattern, 1)
    has = F.regexp_like(text, _lit(pattern))
    return F.when(has, strip_ws(found))


def section_text(text: Column, title: str) -> Column:
    """Non-blank lines after the first line equal (trimmed) to ``title``, up to a blank
    line, each trimmed and joined by single spaces; NULL when absent or empty."""
    pattern = (rf"(?mdU)^{_HS}*{re.escape(title)}{_HS}*(?:\n|$)"
               rf"((?:[^\n]*\S[^\n]*(?:\n|$))*+)")
    body = F.regexp_extract(text, pattern, 1)
    lines = F.filter(F.transform(F.split(body, "\n"), lambda x: strip_ws(x)), lambda x: x != "")
    joined = F.array_join(lines, " ")
    has = F.regexp_like(text, _lit(pattern))
    return F.when(has, nullif_empty(joined))


def store_number_of(value: Column) -> Column:
    """``#NNNN`` from ``Store #NNNN -- City, ST``: the part before `` -- ``, minus a leading ``Store ``."""
    head = F.substring_index(value, " -- ", 1)
    return F.regexp_replace(head, r"^Store ", "")


def after_first(value: Column, sep: str) -> Column:
    """Text after the first occurrence of ``sep``; NULL when it does not occur."""
    pattern = rf"(?s){re.escape(sep)}(.*)$"
    return F.when(F.locate(sep, value) > 0, F.regexp_extract(value, pattern, 1))


def store_location_of(value: Column) -> Column:
    """``City, ST`` from ``Store #NNNN -- City, ST``: the text after the first `` -- ``."""
    return after_first(value, " -- ")


def first_word(value: Column) -> Column:
    """First white-space-delimited word; NULL when there is none."""
    return nullif_empty(F.regexp_extract(value, r"(?U)^\s*(\S+)", 1))


def first_line_starting(text: Column, prefix: str) -> Column:
    """The first line that starts with ``prefix`` (without its line end); NULL if none."""
    pattern = rf"(?md)^({re.escape(prefix)}[^\n]*)"
    return F.when(F.regexp_like(text, _lit(pattern)), F.regexp_extract(text, pattern, 1))


# Inspection findings: a line ``Finding <n> -- [<severity>]`` opens a block; its
# description runs over the following non-blank lines until a blank line, a
# ``Corrective:`` line or the next finding; an optional ``Corrective:`` line follows.
_FINDING_BLOCK = (
    rf"(?mdU)^{_HS}*Finding{_HS}+\d+{_HS}+--{_HS}+\[([^\]\n]*)\]{_HS}*(?:\n|$)"
    rf"((?:(?!{_HS}*Finding{_HS}+\d+{_HS}+--{_HS}+\[)(?!{_HS}*Corrective:)[^\n]*\S[^\n]*(?:\n|$))*+)"
    rf"(?:{_HS}*(Corrective:)([^\n]*))?"
)


def inspection_finding_arrays(text: Column) -> tuple[Column, Column, Column]:
    """Severity, description and corrective-action arrays, one element per finding."""
    pat = _lit(_FINDING_BLOCK)
    sev = F.regexp_extract_all(text, pat, 1)
    desc_raw = F.regexp_extract_all(text, pat, 2)
    marker = F.regexp_extract_all(text, pat, 3)
    corr_raw = F.regexp_extract_all(text, pat, 4)
    desc = F.transform(desc_raw, lambda b: nullif_empty(F.array_join(
        F.filter(F.transform(F.split(b, "\n"), lambda x: strip_ws(x)), lambda x: x != ""), " ")))
    corr = F.zip_with(marker, corr_raw, lambda m, c: F.when(m != "", strip_ws(c)))
    empty = F.array().cast("array<string>")
    return (F.coalesce(sev, empty), F.coalesce(desc, empty), F.coalesce(corr, empty))


# Planogram findings: lines ``<n>. [<status>] <description>``.
_PLANOGRAM_LINE = rf"(?mdU)^{_HS}*\d+\.{_HS}+\[([^\]\n]*)\]([^\n]*)$"


def planogram_finding_arrays(text: Column) -> tuple[Column, Column]:
    pat = _lit(_PLANOGRAM_LINE)
    status = F.regexp_extract_all(text, pat, 1)
    desc = F.transform(F.regexp_extract_all(text, pat, 2), lambda d: strip_ws(d))
    empty = F.array().cast("array<string>")
    return (F.coalesce(status, empty), F.coalesce(desc, empty))


# A dollar amount: '$' then digits and commas, optionally '.' and two digits.
_DOLLARS = r"\$[0-9,]+(?:\.[0-9]{2})?"


def first_dollar_amount(text: Column) -> Column:
    return F.when(F.regexp_like(text, _lit(_DOLLARS)), F.regexp_extract(text, _DOLLARS, 0))


# Search text is tokenised into maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased word tokens; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(text), _lit(TOKEN_PATTERN), 0)


def char_trigrams(text: Column) -> Column:
    """All character trigrams (three consecutive code points) of the lower-cased,
    untrimmed text, one element per position; fewer than three characters gives [].

    One native regular expression: a zero-width look-ahead match at every position
    captures the three characters that follow it. Places inside a character that takes
    two UTF-16 units are not matched.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?s)(?!\p{Cs})(?=(.{3}))"), 1)
