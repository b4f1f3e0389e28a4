"""Shape of the physical plans: the properties large inputs depend on."""

import os

import pytest

from marketlens.plans import orders, search, shops, staff


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [search.final_search_labels, search.daily_search_outcomes,
                                 search.search_session_lengths])
def test_labelling_shuffles_the_log_once(spark, sf001, job):
    labels = job(spark, sf001)
    labels.collect()
    plan = _plan(labels).split("Initial Plan")[0]
    # Rows are shuffled on (sequence, chunk), where no window sorts a whole
    # sequence; the lookup across chunks reuses that shuffle and its scan.
    assert plan.count("FileScan parquet") == 1
    assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") == 1
    assert "hashpartitioning(searchid" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_filter_reaches_the_scan(spark, sf001):
    plan = _plan(search.final_search_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), IsNotNull(day)" in plan \
        or "EqualTo(year,2024)" in plan


def test_current_state_is_an_aggregate_not_a_window(spark, sf001):
    plan = _plan(orders.longest_wait_customers(spark, sf001))
    assert "Window" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_one_earner_per_industry_uses_aggregates(spark, sf001):
    plan = _plan(staff.industry_top_earner_one(spark, sf001))
    assert "Window" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(shops.top_goods_per_shop_day(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<date:date,shopnumber:bigint,id_good:bigint,qty:int>" in scan


def test_no_python_udf_in_relational_reports(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for df in (shops.previous_date_sales(spark, data), orders.problem_orders(spark, data),
               search.daily_search_outcomes(spark, data)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
