"""Polarity scores of sentences worked out by hand."""

import math

import pytest

from tickerlens.operators.polarity import text_scores

LEXICON = [("good", 2.0, "valence"), ("bad", -2.0, "valence"), ("very", 0.3, "booster"), ("not", -0.74, "negation")]

# Text, then the sums of positive and negative valences (each with 1 for the word) and of all valences, and the other words.
CASES = [
    ("good day", 3.0, 0.0, 2.0, 1),
    ("GOOD day", 3.733, 0.0, 2.733, 1),
    ("GOOD DAY", 3.0, 0.0, 2.0, 1),
    ("BAD day", 0.0, 3.733, -2.733, 1),
    ("good but bad", 2.0, 4.0, 1.0 - 3.0, 1),
    ("good day. but bad", 3.0, 4.0, 2.0 - 3.0, 2),
    ("good day!", 3.292, 0.0, 2.292, 1),
    ("bad!!!!!!", 0.0, 3 + 4 * 0.292, -2 - 4 * 0.292, 0),
    ("good day?", 3.0, 0.0, 2.0, 1),
    ("good day??", 3.36, 0.0, 2.36, 1),
    ("good day?????", 3.96, 0.0, 2.96, 1),
    ("very good day", 3.3, 0.0, 2.3, 2),
    ("not a good day", 0.0, 1 + 1.48, -1.48, 3),
    ("plain words!", 0.0, 0.0, 0.0, 2),
    ("", 0.0, 0.0, 0.0, 0),
    (None, 0.0, 0.0, 0.0, 0),
]


def test_scores_by_hand(spark):
    texts = spark.createDataFrame([(str(i), "x", case[0]) for i, case in enumerate(CASES)], "ticker string, link string, summary string")
    found = {int(r.ticker): r for r in text_scores(texts, spark.createDataFrame(LEXICON, "term string, weight double, kind string")).collect()}
    for i, (text, pos, neg, valence, other) in enumerate(CASES):
        total = (pos + neg + other) or 1.0
        want = neg / total, other / total, pos / total, valence / math.sqrt(valence ** 2 + 15)
        assert tuple(found[i])[2:] == pytest.approx(want), text
