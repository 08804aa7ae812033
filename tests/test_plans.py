"""Physical plans: no per-row Python, pushed-down filters, pruned scans."""

from gapmap.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_no_python(spark, small_dir):
    assert "Python" not in _plan(jobs.cleaned(spark, small_dir))


def test_breakdown_scan_is_pruned(spark, small_dir):
    plan = _plan(jobs.status_breakdown(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "export_file" not in scan and "exported_at" not in scan and "row_id" not in scan


def test_hex_cell_runs_after_the_row_filter(spark, small_dir):
    plan = _plan(jobs.cleaned(spark, small_dir))
    lines = plan.splitlines()
    index = next(i for i, l in enumerate(lines) if "h3_cell" in l and "Generate" in l)
    assert any("Filter" in l for l in lines[index + 1 :])
    assert "Python" not in plan


def test_no_cross_or_nested_loop_joins(spark, small_dir):
    for job in (jobs.status_breakdown, jobs.breakdown_by_request, jobs.cell_density_by_request, jobs.drill_down):
        plan = _plan(job(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_cleaning_rules_run_above_the_spread(spark, small_dir):
    plan = _plan(jobs.filtered(spark, small_dir))
    lines = plan.splitlines()
    generate = next(i for i, l in enumerate(lines) if "Generate" in l)
    exchange = next(i for i, l in enumerate(lines) if "Exchange" in l)
    # the plan prints parents first: the row generator sits above the spread
    assert generate < exchange
    below = "\n".join(lines[exchange:])
    assert "regexp_extract" not in below and "RLIKE" not in below
