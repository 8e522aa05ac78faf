"""Reports over a few made-up structured rows, with results worked out by hand."""

import pytest

from shelfdocs.operators import metrics


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.fixture(scope="module")
def findings(spark):
    return spark.createDataFrame([
        ("a", "1000", "Critical", "no exit sign"), ("a", "1000", "Minor", "dust"), ("b", "1000", "Major", "blocked door"),
        ("c", "1001", "Major", "loose wire"), ("d", "1002", "Violation 3-501.16", "warm milk"), ("e", None, None, None),
    ], "file_id string, store_number string, severity string, finding_description string")


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([
        ("1000", "WO-1", "HVAC", "HIGH", "OPEN"), ("1000", "WO-2", "HVAC", "HIGH", "CLOSED"),
        ("1000", "WO-3", "HVAC", "HIGH", "OPEN"), ("1002", "WO-4", "Cooling", "LOW", "OPEN"),
    ], "store_number string, wo_number string, category string, priority string, status string")


@pytest.fixture(scope="module")
def related(spark):
    """Made-up rows of the four related tables."""
    frame = lambda columns, *rows: spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns.split()))
    return {
        "inspection_findings": frame("file_id store_number severity", ("a", "1", "Critical"), ("a", "1", "Critical"),
                                     ("b", "1", "critical"), ("c", "2", "Minor"), (None, "2", "Critical"), ("d", None, "Critical")),
        "maintenance_orders": frame("store_number category status", ("1", "HVAC", "OPEN"), ("3", "HVAC", "CLOSED"),
                                    ("1", None, "OPEN"), ("4", "Doors", "OPEN")),
        "incident_reports": frame("store_number severity", ("5", "LOW"),),
        "planogram_findings": frame("store_number compliance_status", ("1", "COMPLIANT"), ("6", "NON-COMPLIANT")),
    }


def test_measures_of_related_tables_side_by_side(related):
    measure = metrics.TableMeasure
    wanted = [measure("inspection_findings", "Number of inspections", {"LEVEL": "Critical"}),
              measure("maintenance_orders", "backlog", {"trade": "HVAC"}), measure("maintenance_orders", "total orders", name="orders")]
    found = metrics.cross_table_metrics(related, wanted)
    assert found.columns == ["store_number", "inspection_count", "open_order_count", "orders"]
    assert sorted(_rows(found)) == [("1", 1, 1, 2), ("2", 0, 0, 0), ("3", 0, 0, 1), ("4", 0, 0, 1)]
    # A measure counts the same whatever stands beside it.
    alone = {r[0]: r[1] for r in _rows(metrics.cross_table_metrics(related, wanted[:1]))}
    assert alone == {"1": 1, "2": 0}


@pytest.mark.parametrize("table, name, filters", [
    ("inspection_findings", "backlog", {}), ("inspection_findings", "FINDING_COUNT", {"trade": "HVAC"}), ("orders", "backlog", {})])
def test_unknown_measures_tables_and_dimensions_are_errors(related, table, name, filters):
    with pytest.raises(KeyError):
        metrics.cross_table_metrics(related, [metrics.TableMeasure(table, name, filters)])


def test_measures_under_one_name_are_an_error(related):
    twice = [metrics.TableMeasure("inspection_findings", "FINDING_COUNT"), metrics.TableMeasure("planogram_findings", "FINDING_COUNT")]
    with pytest.raises(ValueError, match="names of their own"):
        metrics.cross_table_metrics(related, twice)
