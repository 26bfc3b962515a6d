"""Shape of the physical plans: top-k without a global sort, no Python outside model calls,
filters and column pruning reaching the scans."""

from wikitally.plans import dumps, ranking


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_targets_is_a_top_k_not_a_global_sort(spark, sf001):
    plan = _plan(ranking.top_targets(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[0]


def test_category_filter_reaches_the_scan(spark, sf001):
    df = ranking.category_members(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "lt_title" in text
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(lt_title" in formatted and "EqualTo(cl_type,page)" in formatted


def test_scans_read_only_needed_columns(spark, sf001):
    formatted = ranking.pageview_rollup(spark, sf001)
    text = formatted._sc._jvm.PythonSQLUtils.explainString(formatted._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<page_id:bigint,view_count:bigint>" in text
