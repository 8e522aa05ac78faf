"""Measures and dimensions of the four structured tables, and queries over them.

The semantic model names each table's plain-column dimensions (with synonyms,
scoped per table) and its measures. ``metric_query`` answers any measures by any
dimensions of one table; ``cross_table_metrics`` puts measures of several tables side by
side without the fan-out a row-level join on store would cause.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    name: str
    synonyms: tuple[str, ...]
    build: Callable[[Column], Column]  # an aggregate over the rows that a condition holds for


@dataclass(frozen=True)
class TableModel:
    name: str
    dimensions: dict[str, tuple[str, ...]]  # column -> synonyms
    measures: list[Measure] = field(default_factory=list)

    def resolve_dimension(self, name: str) -> str:
        key = name.strip().lower()
        for col, syns in self.dimensions.items():
            if key == col.lower() or key in (s.lower() for s in syns):
                return col
        raise KeyError(f"unknown dimension {name!r} for table {self.name}")

    def resolve_measure(self, name: str) -> Measure:
        key = name.strip().lower()
        for m in self.measures:
            if key == m.name.lower() or key in (s.lower() for s in m.synonyms):
                return m
        raise KeyError(f"unknown measure {name!r} for table {self.name}")


def _count_rows(applies: Column) -> Column:
    return F.count_if(applies)


def _count_where(column: str, value: str) -> Callable[[Column], Column]:
    return lambda applies: F.count_if(applies & (F.col(column) == value))


# Dimension names and synonyms of the semantic model, per table.
_STORE = ("store", "store #", "location number")
_CITY = ("city", "location")

MODELS = {
    "inspection_findings": TableModel(
        "inspection_findings",
        {"file_id": (), "file_name": (), "store_number": _STORE, "store_location": _CITY,
         "inspection_date": ("date", "inspected on"),
         "inspection_type": ("type", "kind of inspection"),
         "inspector_name": ("inspector", "auditor"),
         "overall_result": ("result", "score", "pass/fail"),
         "severity": ("finding severity", "level"),
         "finding_description": ("finding", "issue", "problem"),
         "corrective_action": ("action", "fix", "remedy")},
        [Measure("FINDING_COUNT", ("number of findings", "total findings"), _count_rows),
         Measure("INSPECTION_COUNT", ("number of inspections",),
                 lambda applies: F.count_distinct(F.when(applies, F.col("file_id"))))]),
    "maintenance_orders": TableModel(
        "maintenance_orders",
        {"file_id": (), "file_name": (),
         "wo_number": ("work order", "work order number", "wo"),
         "store_number": _STORE, "store_location": _CITY,
         "date_opened": ("opened", "created date"),
         "date_closed": ("closed", "completed date"),
         "priority": ("urgency", "priority level"),
         "category": ("maintenance type", "trade"),
         "equipment": ("unit", "asset"),
         "problem_description": ("problem", "issue"),
         "resolution": ("fix", "repair"),
         "cost": ("repair cost", "total cost"),
         "status": ("open/closed", "state")},
        [Measure("ORDER_COUNT", ("number of work orders", "total orders"), _count_rows),
         Measure("OPEN_ORDER_COUNT", ("open orders", "backlog"),
                 _count_where("status", "OPEN"))]),
    "incident_reports": TableModel(
        "incident_reports",
        {"file_id": (), "file_name": (), "store_number": _STORE, "store_location": _CITY,
         "incident_date": ("date", "when"),
         "incident_type": ("type", "kind of incident"),
         "severity": ("level", "seriousness"),
         "reported_by": ("reporter", "who reported"),
         "description": ("what happened", "details"),
         "root_cause": ("cause", "why"),
         "corrective_actions": ("actions", "remedy"),
         "estimated_cost": ("cost", "loss")},
        [Measure("INCIDENT_COUNT", ("number of incidents", "total incidents"), _count_rows)]),
    "planogram_findings": TableModel(
        "planogram_findings",
        {"file_id": (), "file_name": (), "store_number": _STORE, "store_location": _CITY,
         "audit_date": ("date", "audited on"),
         "department": ("aisle", "section"),
         "planogram_id": ("planogram", "pog"),
         "overall_compliance": ("compliance rate", "compliance %"),
         "compliance_status": ("status", "compliant/non-compliant"),
         "finding_description": ("finding", "issue")},
        [Measure("FINDING_COUNT", ("number of findings",), _count_rows),
         Measure("NON_COMPLIANT_COUNT", ("violations", "non-compliant findings"),
                 _count_where("compliance_status", "NON-COMPLIANT"))]),
}


def metric_query(table: DataFrame, table_name: str, dimensions: list[str], measures: list[str],
                 filters: dict[str, str] | None = None) -> DataFrame:
    """Measures of one structured table grouped by dimensions given by name or synonym.

    ``filters`` maps dimension names (or synonyms) to exact values. Unknown names
    raise ``KeyError``. Output columns are the resolved dimension columns followed by
    the measures in lower case.
    """
    model = MODELS[table_name]
    dims = [model.resolve_dimension(d) for d in dimensions]
    chosen = [model.resolve_measure(m) for m in measures]
    df = table
    for name, value in (filters or {}).items():
        df = df.where(F.col(model.resolve_dimension(name)) == F.lit(value))
    aggs = [m.build(F.lit(True)).cast("bigint").alias(m.name.lower()) for m in chosen]
    return df.groupBy(*dims).agg(*aggs)


#: Tables related by these columns; a query may combine measures of tables that share one.
RELATED_BY = {"store_number": ("inspection_findings", "maintenance_orders", "incident_reports", "planogram_findings")}


@dataclass(frozen=True)
class TableMeasure:
    """A measure of one table, by name or synonym, over rows with the given dimension values."""

    table: str
    measure: str
    filters: dict[str, str] = field(default_factory=dict)
    name: str | None = None  # of the result column; the measure's own name by default


def cross_table_metrics(tables: dict[str, DataFrame], measures: Iterable[TableMeasure],
                        by: str = "store_number") -> DataFrame:
    """Measures of several related tables side by side, one row per value of ``by``.

    Each table is read once and reduced to one row per value, with a filter of its own for
    each measure; the small results are then put together with a union and one more
    aggregation. So no measure is multiplied by the rows of another table, and adding a
    measure changes no other one. A value appears if any measure has a row for it after its
    filter; measures without rows there are 0. Unknown tables, measures, dimensions and
    relationships raise ``KeyError``; two measures under one name raise ``ValueError``.
    """
    chosen: dict[str, list[tuple[str, Column, Column]]] = {}
    names = []
    for wanted in measures:
        if wanted.table not in RELATED_BY.get(by, ()):
            raise KeyError(f"{wanted.table!r} has no relationship by {by!r}")
        model = MODELS[wanted.table]
        measure = model.resolve_measure(wanted.measure)
        applies = F.lit(True)
        for dimension, value in wanted.filters.items():
            applies = applies & F.coalesce(F.col(model.resolve_dimension(dimension)) == F.lit(value), F.lit(False))
        names.append(wanted.name or measure.name.lower())
        chosen.setdefault(wanted.table, []).append((names[-1], measure.build(applies), applies))
    if len({n.lower() for n in [*names, by]}) != len(names) + 1:
        raise ValueError(f"measures need names of their own: {', '.join(names)}")
    combined = None
    for table, columns in chosen.items():
        any_applies = columns[0][2]
        for _, _, applies in columns[1:]:
            any_applies = any_applies | applies
        own = {name for name, _, _ in columns}
        part = (tables[table].where(F.col(by).isNotNull() & any_applies).groupBy(by)
                .agg(*[value.cast("bigint").alias(name) for name, value, _ in columns])
                .select(by, *[F.col(n) if n in own else F.lit(None).cast("bigint").alias(n) for n in names]))
        combined = part if combined is None else combined.unionByName(part)
    if combined is None:
        raise ValueError("no measure was asked for")
    return combined.groupBy(by).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])


#: The store measures that are shown side by side.
STORE_MEASURES = (
    TableMeasure("inspection_findings", "FINDING_COUNT"), TableMeasure("inspection_findings", "INSPECTION_COUNT"),
    TableMeasure("maintenance_orders", "ORDER_COUNT"), TableMeasure("maintenance_orders", "OPEN_ORDER_COUNT"),
    TableMeasure("incident_reports", "INCIDENT_COUNT"),
    TableMeasure("planogram_findings", "FINDING_COUNT", name="planogram_finding_count"),
    TableMeasure("planogram_findings", "NON_COMPLIANT_COUNT"))


def related_metrics(inspection: DataFrame, maintenance: DataFrame, incident: DataFrame,
                    planogram: DataFrame) -> DataFrame:
    """All seven store measures, one row per non-NULL store."""
    tables = dict(zip(RELATED_BY["store_number"], (inspection, maintenance, incident, planogram)))
    return cross_table_metrics(tables, STORE_MEASURES)
