"""Plan shape: keyed windows, no single-partition exchange, Python only in the model jobs, pruned scans."""

import pytest

from tickerlens.plans import common, features, models, news


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_windows_are_keyed_by_ticker(spark, sf0001):
    plan = plan_of(common.features(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("windowspecdefinition(ticker" in w for w in windows)


def test_models_train_in_one_grouped_python_stage(spark, sf0001):
    plan = plan_of(models.walk_forward_scores(spark, sf0001))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(news.approx_news_reach(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "published_text" in scan and "title" not in scan


def test_report_trains_once(spark, sf0001):
    from tickerlens.plans import reports

    plan = plan_of(reports.model_results(spark, sf0001))
    assert plan.count("FlatMapGroupsInPandas") == 1


def test_range_jobs_drop_other_pages_before_extracting_text(spark, sf0001):
    _, pages = news.wanted(spark, sf0001, "2024-12-01", "2024-12-31")
    _, every = news.wanted(spark, sf0001)
    assert "LeftSemi" in plan_of(pages)
    assert 0 < pages.count() < every.count()
