"""Physical plan properties the jobs are built around."""

import contextlib
import io

from catalog_engine import jobs


def _plan(df, mode: str | None = None) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode) if mode else df.explain()
    return buf.getvalue()


def test_comparison_plan(spark, sf001):
    plan = _plan(jobs.catalog_comparison(spark, sf001))
    # one JSON parse per store, with the status filter reaching both scans
    assert plan.count("parseJson(") == 2
    assert plan.count("EqualTo(status,200)") == 2
    # dedups cut a hot key per task before the exchange
    assert "WindowGroupLimit" in plan and "Partial" in plan
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_raw_body_never_shuffled(spark, sf001):
    plan = _plan(jobs.steam_dedup(spark, sf001), "formatted")
    # node details: "(n) Exchange" followed by "Input [k]: [columns]"
    sections = plan.split("\n\n")
    exchanges = [sec for sec in sections if ") Exchange" in sec.splitlines()[0]]
    assert exchanges
    for sec in exchanges:
        inputs = [line for line in sec.splitlines() if line.startswith("Input")]
        assert inputs and all("body#" not in line for line in inputs)
    # ... while the scan does read it
    assert any(line.startswith("ReadSchema") and "body:string" in line for line in plan.splitlines())


def test_search_counts_use_equi_joins(spark, sf001):
    plan = _plan(jobs.search_log(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
