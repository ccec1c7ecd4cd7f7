"""Feature jobs against their reference SQL on the raw tables."""

import pytest

from tests.compare import assert_same_rows, duck_rows
from tickerlens.plans import features, reports

CASES = [
    (features.price_feature_table, features.PRICE_FEATURE_TABLE_SQL),
    (features.train_holdout_split, features.TRAIN_HOLDOUT_SPLIT_SQL),
    (features.latest_feature_row, features.LATEST_FEATURE_ROW_SQL),
    (features.forecast_feature_frame, features.FORECAST_FEATURE_FRAME_SQL),
    (features.trailing_month_features, features.TRAILING_MONTH_FEATURES_SQL),
    (features.feature_preview, features.FEATURE_PREVIEW_SQL),
    (features.as_of_feature_history, features.AS_OF_FEATURE_HISTORY_SQL),
    (features.moving_average_baseline_metrics, features.MOVING_AVERAGE_BASELINE_METRICS_SQL),
    (features.sentiment_feature_table, features.SENTIMENT_FEATURE_TABLE_SQL),
    (features.sentiment_join_at_midnight, features.SENTIMENT_JOIN_AT_MIDNIGHT_SQL),
    (reports.baseline_daily_report, reports.BASELINE_DAILY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(sql, data_dir))
