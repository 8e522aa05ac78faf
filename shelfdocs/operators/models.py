"""Extraction by a caller's model, a batch of documents at a time.

A model is a function ``(doc_type, texts) -> payloads``: it gets the texts of several
documents of one type and returns as many dicts. ``PAYLOAD_FIELDS`` lists what each type
declares, the columns of its findings table included.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdocs.functions.payload import (INCIDENT_FIELDS, INSPECTION_FIELDS, INSPECTION_FINDING_KEYS, MAINTENANCE_FIELDS,
                                         PLANOGRAM_FIELDS, PLANOGRAM_FINDING_KEYS)
from shelfdocs.operators.extract import LANDING_COLUMNS

Model = Callable[[str, list[str]], list[dict]]

#: Fields of each type's payload, and the columns of its findings.
PAYLOAD_FIELDS: dict[str, tuple[list[str], list[str]]] = {
    "INSPECTION": (INSPECTION_FIELDS, INSPECTION_FINDING_KEYS),
    "MAINTENANCE": (MAINTENANCE_FIELDS, []),
    "INCIDENT": (INCIDENT_FIELDS, []),
    "PLANOGRAM": (PLANOGRAM_FIELDS, PLANOGRAM_FINDING_KEYS),
}
#: Documents that a model gets at once.
BATCH = 32


def whole_payload(doc_type: str, answer: dict) -> dict:
    """An answer with exactly the fields its type declares; what the model left out is null.

    Findings are lists of equal length, one per column; shorter ones are filled up with null.
    """
    if not isinstance(answer, dict):
        raise TypeError(f"the answer is a {type(answer).__name__}, not a dict")
    fields, columns = PAYLOAD_FIELDS[doc_type]
    payload = {name: answer.get(name) for name in fields}
    if columns:
        given = answer.get("findings") or {}
        lists = [list(given.get(name) or []) for name in columns]
        longest = max(map(len, lists))
        payload["findings"] = {name: found + [None] * (longest - len(found)) for name, found in zip(columns, lists)}
    return payload


def answer_each(model: Model, doc_type: str, texts: list[str], size: int = BATCH) -> list[str | Exception]:
    """The payload of each text as JSON, or the error that it causes.

    A batch that fails is asked again in halves until the failing document stands alone, so
    it costs a few further calls and no other document its answer.
    """
    found: list = [None] * len(texts)
    waiting = [range(start, min(start + size, len(texts))) for start in range(0, len(texts), size)]
    while waiting:
        rows = waiting.pop()
        try:
            answers = model(doc_type, [texts[k] for k in rows])
            if len(answers) != len(rows):
                raise ValueError(f"{len(answers)} answers for {len(rows)} documents")
            for k, answer in zip(rows, answers):
                found[k] = json.dumps(whole_payload(doc_type, answer), ensure_ascii=False, allow_nan=False)
        except Exception as error:
            half = len(rows) // 2
            if half:
                waiting += [rows[:half], rows[half:]]
            else:
                found[rows[0]] = error
    return found


def extract_with_model(docs: DataFrame, load_model: Callable[[], Model], as_of, model_version: str,
                       size: int = BATCH) -> DataFrame:
    """Landing rows by a caller's model for documents (file_id, file_name, relative_path,
    doc_type, text).

    ``load_model`` is called once per task. A document without text, of an undeclared type or
    for which the model fails becomes a row with NULL ``extracted`` and the error, never a
    failed job.
    """
    given = ["file_id", "file_name", "relative_path", "doc_type"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for rows in batches:
            extracted = pd.Series(None, rows.index, object)
            errors = pd.Series(None, rows.index, object)
            readable = rows["text"].notna() & rows["doc_type"].isin(list(PAYLOAD_FIELDS))
            errors[~readable] = "no_text"
            errors[~rows["doc_type"].isin(list(PAYLOAD_FIELDS))] = "unknown_type"
            for doc_type, group in rows[readable].groupby("doc_type"):
                for k, answer in zip(group.index, answer_each(model, doc_type, group["text"].tolist(), size)):
                    if isinstance(answer, Exception):
                        errors[k] = f"{type(answer).__name__}: {answer}"
                    else:
                        extracted[k] = answer
            yield rows[given].assign(extracted=extracted, extract_error=errors)

    out = docs.select(*given, "text").mapInPandas(
        run, "file_id string, file_name string, relative_path string, doc_type string, extracted string, extract_error string")
    return out.select("*", F.lit(None).cast("string").alias("scores"), F.lit(model_version).alias("model_version"),
                      F.lit(as_of).cast("timestamp_ntz").alias("extract_ts")).select(*LANDING_COLUMNS)


# -- a model that reads lines -----------------------------------------------------------

# Where each field stands: a ``Label: value`` line, or a section under a title.
_PLACES = {
    "INSPECTION": {"inspection_date": "Date", "inspector_name": "Inspector", "overall_result": "Result"},
    "MAINTENANCE": {"date_opened": "Date Opened", "date_closed": "Date Closed", "category": "Category",
                    "equipment": "Equipment", "description": "Problem Description", "resolution": "Resolution",
                    "cost": "Cost"},
    "INCIDENT": {"incident_date": "Date/Time", "incident_type": "Incident Type", "reported_by": "Reported By",
                 "severity": "Severity", "description": "Incident Description", "root_cause": "Root Cause",
                 "corrective_actions": "Corrective Actions"},
    "PLANOGRAM": {"audit_date": "Audit Date", "department": "Department", "planogram_id": "Planogram",
                  "overall_compliance": "Compliance"},
}
_FINDING = re.compile(r"Finding\s+\d+\s+--\s+\[(.*?)\]$")
_AUDIT_LINE = re.compile(r"\d+\.\s+\[(.*?)\](.*)")


def _read_document(doc_type: str, text: str) -> dict:
    lines = [line.strip() for line in text.split("\n")]
    title = next((line for line in lines if line), None)
    if title is None:
        raise ValueError("document has no text")
    labels: dict[str, str] = {}
    sections: dict[str, list[str]] = {}
    findings: list[list] = []
    open_text: list[str] | None = None  # the section or finding that further lines belong to
    for line in lines:
        label, colon, value = line.partition(":")
        found, audit = _FINDING.match(line), _AUDIT_LINE.match(line)
        if not line:
            open_text = None
        elif found:
            open_text = []
            findings.append([found[1], open_text, None])
        elif label == "Corrective" and colon and findings and open_text is findings[-1][1]:
            findings[-1][2], open_text = value.strip(), None
        elif open_text is not None:
            open_text.append(line)
        elif audit:
            findings.append([audit[1], [audit[2].strip()], None])
        elif line in _PLACES[doc_type].values() and line not in sections:
            open_text = sections[line] = []
        if colon:
            labels.setdefault(label, value.strip())
    read = {name: labels.get(place) or " ".join(sections.get(place, [])) or None for name, place in _PLACES[doc_type].items()}
    number, _, location = labels.get("Store" if doc_type == "PLANOGRAM" else "Location", "").partition(" -- ")
    read |= {"store_number": number.removeprefix("Store ") or None, "store_location": location or None}
    if doc_type == "INSPECTION":
        read["inspection_type"] = title.removesuffix(" INSPECTION")
    if doc_type == "MAINTENANCE":
        head = next((line.split("|") for line in lines if line.startswith("WO-")), [])
        read |= dict(zip(("wo_number", "priority", "status"), (part.partition(":")[2].strip() or part.strip() for part in head)))
    if doc_type == "INCIDENT":
        amount = re.search(r"\$[0-9,]+(?:\.[0-9]{2})?", text)
        read |= {"severity": (read["severity"] or "").partition(" ")[0] or None, "estimated_cost": amount and amount[0]}
    columns = zip(*((kind, " ".join(body) or None, action) for kind, body, action in findings))
    read["findings"] = dict(zip(PAYLOAD_FIELDS[doc_type][1], columns))
    return read


def read_lines(doc_type: str, texts: list[str]) -> list[dict]:
    """A model without training: it reads labelled lines, sections and findings one by one."""
    return [_read_document(doc_type, text) for text in texts]
