"""Sentiment expressions: article classes, the weighted news score, signals and gains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the positive, neutral and negative article shares in the news score.
CLASS_WEIGHTS = (1.0, 0.25, -1.0)
# Score at or above which the news counts as a buy signal.
BUY_THRESHOLD = 0.7
# Score at or above which the news counts as neutral rather than negative for the gain.
NEUTRAL_THRESHOLD = 0.3


def classify_polarity(pos: Column, neg: Column) -> Column:
    """'negative' when neg > pos, 'positive' when pos > neg, else 'neutral'."""
    return F.when(neg > pos, "negative").when(pos > neg, "positive").otherwise("neutral")


def news_score(pos: Column, neu: Column, neg: Column, weights=CLASS_WEIGHTS) -> Column:
    """``pos/n*w_pos + neu/n*w_neu + neg/n*w_neg``, left to right in double precision; null when n = 0.

    The order of operations is kept on purpose: a threshold test on the sum can
    fall either side of 0.3 or 0.7 depending on it.
    """
    n = (pos + neu + neg).cast("double")
    wp, wn, wg = (F.lit(float(w)) for w in weights)

    def share(c: Column) -> Column:
        return F.try_divide(c.cast("double"), n)

    return F.when(n > 0, share(pos) * wp + share(neu) * wn + share(neg) * wg)


def buy_signal(score: Column, threshold: float = BUY_THRESHOLD) -> Column:
    """1 when the score reaches the threshold, else 0 (also for a null score)."""
    return F.when(score >= F.lit(threshold), 1).otherwise(0).cast("int")


def up_gain(score: Column, high: float = BUY_THRESHOLD, mid: float = NEUTRAL_THRESHOLD) -> Column:
    """Factor for a predicted rise: 1.5 on good news, 1.0 on middling, 0.5 on bad, 1.0 on none."""
    return (
        F.when(score.isNull(), 1.0).when(score >= high, 1.5).when(score >= mid, 1.0).otherwise(0.5)
    )


def down_gain(score: Column, high: float = BUY_THRESHOLD, mid: float = NEUTRAL_THRESHOLD) -> Column:
    """Factor for a predicted fall: 0.5 on good news, 1.0 on middling, 1.5 on bad, 1.0 on none."""
    return (
        F.when(score.isNull(), 1.0).when(score >= high, 0.5).when(score >= mid, 1.0).otherwise(1.5)
    )


def scaled_delta(delta: Column, up: Column, down: Column) -> Column:
    """A predicted move scaled by the gain for its direction."""
    return F.when(delta >= 0, delta * up).otherwise(delta * down)
