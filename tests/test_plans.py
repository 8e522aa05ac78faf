"""Physical plans have the shape the jobs are designed for."""

import contextlib
import io
import re

from shelfdocs.plans import jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_catalog_prefix_join_is_an_equi_join(spark, sf_small):
    plan = plan_of(jobs.document_catalog_job(spark, sf_small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_rule_stages_stay_on_the_jvm(spark, sf_small):
    for job in (jobs.classify_documents_job, jobs.extract_inspections_job, jobs.inspection_findings_job,
                jobs.critical_findings_from_text_job, jobs.maintenance_orders_job):
        df = job(spark, sf_small)
        df.collect()
        plan = plan_of(df)
        assert "Python" not in plan and "MapInPandas" not in plan
        # Operators inside whole-stage code generation are marked with '*'.
        assert re.search(r"^[\s:|+-]*\* \w", plan, re.M)


def test_type_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = plan_of(jobs.maintenance_orders_job(spark, sf_small))
    assert "PushedFilters: [IsNotNull(doc_type), EqualTo(doc_type,MAINTENANCE)]" in plan
    assert "ReadSchema: struct<file_id:string,file_name:string,doc_type:string,extracted:string," \
           "extract_ts:timestamp_ntz>" in plan


def test_scan_library_never_reads_content(spark, sf_small):
    plan = plan_of(jobs.scan_library_job(spark, sf_small))
    assert "content" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_store_measures_join_nothing(spark, sf_small):
    plan = plan_of(jobs.related_metrics_job(spark, sf_small))
    assert "Join" not in plan


def test_keyword_scoring_broadcasts_the_request_side(spark, sf_small):
    plan = plan_of(jobs.keyword_search_job(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "WindowGroupLimit" in plan
