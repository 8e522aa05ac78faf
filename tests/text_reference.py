"""A plain-Python, line-by-line reading of the document layouts.

Used only by tests, to check the Spark regular-expression rules on every staged
file: it walks lines one at a time, exactly as the layout rules are stated.
"""

from __future__ import annotations

import re


def decode(content: bytes | None):
    if content is None:
        return None, "missing"
    if len(content) == 0:
        return None, "empty"
    try:
        return content.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "not_utf8"


def lines_of(text: str) -> list[str]:
    return [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]


def title(text: str | None):
    if text is None:
        return None
    for ln in text.split("\n"):
        if ln.strip():
            return ln.strip()
    return None


def label(title_text):
    if title_text is None:
        return None
    if title_text.endswith("INSPECTION"):
        return "Inspection Report"
    return {"MAINTENANCE WORK ORDER": "Maintenance Work Order",
            "STORE INCIDENT REPORT": "Incident Report",
            "PLANOGRAM COMPLIANCE AUDIT": "Planogram Audit"}.get(title_text)


TYPES = {"Inspection Report": "INSPECTION", "Maintenance Work Order": "MAINTENANCE",
         "Incident Report": "INCIDENT", "Planogram Audit": "PLANOGRAM"}


def doc_type(text):
    return TYPES.get(label(title(text)), "UNKNOWN")


def label_value(lines, name):
    for ln in lines:
        if ln.startswith(name + ":"):
            return ln[len(name) + 1:].strip()
    return None


def section(lines, name):
    for i, ln in enumerate(lines):
        if ln.strip() == name:
            out = []
            for nxt in lines[i + 1:]:
                if not nxt.strip():
                    break
                out.append(nxt.strip())
            return " ".join(out) or None
    return None


def store(value):
    if value is None:
        return None, None
    head, sep, tail = value.partition(" -- ")
    number = head[len("Store "):] if head.startswith("Store ") else head
    return number, (tail if sep else None)


FINDING = re.compile(r"^\s*Finding\s+\d+\s+--\s+\[([^\]]*)\]\s*$")
PLANO = re.compile(r"^\s*\d+\.\s+\[([^\]]*)\](.*)$")


def inspection(text):
    lines = lines_of(text)
    num, loc = store(label_value(lines, "Location"))
    t = title(text)
    sev, desc, corr = [], [], []
    i = 0
    while i < len(lines):
        m = FINDING.match(lines[i])
        if not m:
            i += 1
            continue
        sev.append(m.group(1))
        body, c = [], None
        i += 1
        while i < len(lines):
            ln = lines[i]
            if not ln.strip() or FINDING.match(ln) or ln.strip().startswith("Corrective:"):
                break
            body.append(ln.strip())
            i += 1
        if i < len(lines) and lines[i].strip().startswith("Corrective:"):
            c = lines[i].strip()[len("Corrective:"):].strip()
            i += 1
        desc.append(" ".join(body) or None)
        corr.append(c)
    return {"store_number": num, "store_location": loc,
            "inspection_date": label_value(lines, "Date"),
            "inspection_type": t[:-len(" INSPECTION")] if t and t.endswith(" INSPECTION") else t,
            "inspector_name": label_value(lines, "Inspector"),
            "overall_result": label_value(lines, "Result"),
            "severities": sev, "descriptions": desc, "corrective_actions": corr}


def maintenance(text):
    lines = lines_of(text)
    num, loc = store(label_value(lines, "Location"))
    wo = next((ln for ln in lines if ln.startswith("WO-")), None)
    parts = [p.strip() for p in wo.split("|")] if wo is not None else []

    def after(i, key):
        if len(parts) <= i or key not in parts[i]:
            return None
        return parts[i].split(key, 1)[1].strip()

    return {"wo_number": parts[0] if parts else None, "store_number": num, "store_location": loc,
            "date_opened": label_value(lines, "Date Opened"),
            "date_closed": label_value(lines, "Date Closed"),
            "priority": after(1, "Priority:"),
            "category": label_value(lines, "Category"),
            "equipment": label_value(lines, "Equipment"),
            "description": section(lines, "Problem Description"),
            "resolution": section(lines, "Resolution"),
            "cost": section(lines, "Cost"),
            "status": after(2, "Status:")}


def incident(text):
    lines = lines_of(text)
    num, loc = store(label_value(lines, "Location"))
    sev = label_value(lines, "Severity")
    cost = re.search(r"\$[0-9,]+(?:\.[0-9]{2})?", text)
    return {"store_number": num, "store_location": loc,
            "incident_date": label_value(lines, "Date/Time"),
            "incident_type": label_value(lines, "Incident Type"),
            "severity": sev.split()[0] if sev and sev.split() else None,
            "reported_by": label_value(lines, "Reported By"),
            "description": section(lines, "Incident Description"),
            "root_cause": section(lines, "Root Cause"),
            "corrective_actions": section(lines, "Corrective Actions"),
            "estimated_cost": cost.group(0) if cost else None}


def planogram(text):
    lines = lines_of(text)
    num, loc = store(label_value(lines, "Store"))
    st, de = [], []
    for ln in lines:
        m = PLANO.match(ln)
        if m:
            st.append(m.group(1))
            de.append(m.group(2).strip())
    return {"store_number": num, "store_location": loc,
            "audit_date": label_value(lines, "Audit Date"),
            "department": label_value(lines, "Department"),
            "planogram_id": label_value(lines, "Planogram"),
            "overall_compliance": label_value(lines, "Compliance"),
            "statuses": st, "descriptions": de}


EXTRACTORS = {"INSPECTION": inspection, "MAINTENANCE": maintenance, "INCIDENT": incident,
              "PLANOGRAM": planogram}
