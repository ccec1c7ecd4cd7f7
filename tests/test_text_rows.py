"""Texts are summarised and scored in their own rows."""

import pytest

from tickerlens.operators.polarity import text_classes, text_scores
from tickerlens.operators.summaries import article_keywords, summarize_texts


@pytest.mark.parametrize("run", [summarize_texts, article_keywords, text_classes, text_scores])
def test_no_token_is_sorted_or_shuffled(spark, run):
    texts = spark.createDataFrame([("A", "l", "u", "Good day. Bad day.", "Good day.")], "ticker string, link string, url string, body string, summary string")
    lexicon = spark.createDataFrame([("good", 2.0, "valence"), ("a", 0.0, "stop")], "term string, weight double, kind string")
    plan = run(texts, lexicon)._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange", "Sort", "Window", "Generate"))
