"""One MLlib model of all tickers, stored and read back."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickerlens.plans.common import features
from tickerlens.plans.models import pooled_price_model, price_model_holdout_metrics
from tickerlens.operators.splits import train_holdout_split


def test_pooled_model_scores_every_ticker(spark, sf0001, scratch):
    found = {r.ticker: r for r in pooled_price_model(spark, sf0001, store=scratch).collect()}
    own = {r.ticker: r for r in price_model_holdout_metrics(spark, sf0001).collect()}
    split = train_holdout_split(features(spark, sf0001)).cache()
    counts = split.groupBy("ticker").agg(F.count_if(F.expr("split = 'train'")).alias("t"), F.count_if(F.expr("split = 'holdout'")).alias("h"))
    assert {t: (r.n_train, r.n_holdout) for t, r in found.items()} == {r.ticker: (r.t, r.h) for r in counts.collect()}
    assert {t: r.own_rmse for t, r in found.items()} == {t: pytest.approx(own[t].rmse) if t in own else None for t in found}
    model = PipelineModel.load(os.path.join(scratch, "model"))
    holdout = model.transform(split.where("split = 'holdout'")).groupBy("ticker").agg(F.sqrt(F.avg((F.col("prediction") - F.col("close")) ** 2)))
    assert_same_rows(holdout.collect(), [(t, r.rmse) for t, r in found.items() if r.n_holdout])
