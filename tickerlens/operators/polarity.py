"""Lexicon polarity of article summaries (rule-based, after Hutto and Gilbert's VADER).

Each text is scored in its own row: Spark splits it into tokens, and a small
function adds up their valences. The lexicon has a fixed size and goes with it.

Rules: a 'valence' token has valence v = weight. A 'booster' just before it
moves v away from zero by the booster's weight (v + b for v > 0, v - b for
v < 0). A 'negation' among the three tokens before it multiplies v by -0.74.
Then ``pos = sum(v + 1 | v > 0)`` and ``neg = sum(1 - v | v < 0)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.sentiment import classify_polarity
from tickerlens.functions.text import sentence_words, sentences, spaced_words
from tickerlens.operators.shipping import ship_package

KEY = ["ticker", "link"]
# Factor applied to a valence that follows a negation within three tokens.
NEGATION_SCALAR = -0.74
# Normalisation constant of the compound score: s / sqrt(s^2 + alpha).
COMPOUND_ALPHA = 15.0
NEGATION_REACH = 3
# Emphasis: what capitals and marks add to a valence, and how clauses around 'but' weigh.
CAPITALS_GAIN = 0.733
EXCLAMATION_GAIN = 0.292
QUESTION_GAIN = 0.18
MANY_QUESTIONS = 0.96
BEFORE_BUT, AFTER_BUT = 0.5, 1.5


SUMS = "pos_sum double, neg_sum double, valence_sum double, neutral_tokens long"
Terms = dict[str, tuple[str, float]]


def terms(lexicon: DataFrame) -> Terms:
    """Kind and weight of each term."""
    return {row.term: (row.kind, row.weight) for row in lexicon.select("term", "kind", "weight").collect()}


def valences(found: list[str], lexicon: Terms) -> list[float]:
    """The rule-adjusted valence of each token of a text, 0 for those without one."""
    known = [lexicon.get(token, ("", 0.0)) for token in found]
    out = []
    for i, (kind, v) in enumerate(known):
        if kind != "valence" or not v:
            out.append(0.0)
            continue
        if i and known[i - 1][0] == "booster":
            v += known[i - 1][1] if v > 0 else -known[i - 1][1]
        if any(kind == "negation" for kind, _ in known[max(i - NEGATION_REACH, 0):i]):
            v *= NEGATION_SCALAR
        out.append(v)
    return out


def sums(found: list[float]) -> tuple[float, float, float, int]:
    """Of the valences of a text: pos and neg sums, the valence sum and the number of neutral tokens."""
    return sum_of(v + 1.0 for v in found if v > 0), sum_of(1.0 - v for v in found if v < 0), sum_of(found), found.count(0.0)


def sum_of(numbers: Iterable[float]) -> float:
    """The numbers added one after the other, as Spark adds them."""
    total = 0.0
    for number in numbers:
        total += number
    return total


def emphasised(found: list[float], tokens: list[str], capitals: list[bool]) -> list[float]:
    """The valences of a sentence with the weight of words in capitals and of clauses around 'but'."""
    mixed = not all(capitals)
    but = tokens.index("but") if "but" in tokens else None
    out = []
    for i, v in enumerate(found):
        if v and mixed and capitals[i]:
            v += math.copysign(CAPITALS_GAIN, v)
        out.append(v if but is None or i == but else v * (BEFORE_BUT if i < but else AFTER_BUT))
    return out


def polarity_sums(texts: DataFrame, lexicon: DataFrame, text_col: str = "summary", key=KEY) -> DataFrame:
    """Per text: pos and neg sums, the valence sum and the neutral-token count; zeros for a text without tokens."""
    ship_package()
    known = terms(lexicon)
    summed = F.udf(lambda found: sums(valences(found.split(), known)), SUMS, useArrow=True)
    return texts.select(*key, summed(F.lower(spaced_words(F.col(text_col)))).alias("s")).select(*key, "s.*")


def text_classes(texts: DataFrame, lexicon: DataFrame, key=KEY, text_col: str = "summary") -> DataFrame:
    """``key, pos, neg, class`` of each text."""
    s = polarity_sums(texts, lexicon, text_col, key)
    return s.select(*key, F.col("pos_sum").alias("pos"), F.col("neg_sum").alias("neg"),
                    classify_polarity(F.col("pos_sum"), F.col("neg_sum")).alias("class"))


def emphatic_sums(texts: DataFrame, lexicon: DataFrame, text_col: str = "summary", key=KEY) -> DataFrame:
    """``polarity_sums`` sentence by sentence, with the writer's emphasis.

    Within a sentence, a valence word in capitals among words that are not gains
    CAPITALS_GAIN; what comes before 'but' counts half, what follows it one and
    a half times. Exclamation and question marks strengthen the side that
    prevails in their sentence.
    """
    ship_package()
    known = terms(lexicon)

    def marks(sentence: Column) -> Column:
        count = lambda mark: F.length(sentence) - F.length(F.replace(sentence, F.lit(mark), F.lit("")))
        asked = F.when(count("?") > 3, MANY_QUESTIONS).when(count("?") > 1, count("?") * QUESTION_GAIN).otherwise(0.0)
        return (F.least(count("!"), F.lit(4)) * EXCLAMATION_GAIN + asked).cast("double")

    def summed(found: str, lowered: str, marks: list[float]) -> tuple[float, float, float, int]:
        pos = neg = valence = 0.0
        neutral = 0
        for line, low, mark in zip(found.split("\n"), lowered.split("\n"), marks):
            tokens, loud = low.split(), [len(w) > 1 and w == w.upper() != w.lower() for w in line.split()]
            p, n, v, others = sums(emphasised(valences(tokens, known), tokens, loud))
            pos, neg = pos + p + (mark if v > 0 else 0.0), neg + n + (mark if v < 0 else 0.0)
            valence, neutral = valence + v + (math.copysign(mark, v) if v else 0.0), neutral + others
        return pos, neg, valence, neutral

    split = texts.select(*key, sentences(F.col(text_col)).alias("sentences"))
    parts = split.select(*key, F.transform("sentences", marks).alias("marks"), sentence_words(F.col("sentences")).alias("words"))
    return parts.select(*key, F.udf(summed, SUMS, useArrow=True)("words", F.lower("words"), "marks").alias("s")).select(*key, "s.*")


def text_scores(texts: DataFrame, lexicon: DataFrame, key=KEY, text_col: str = "summary") -> DataFrame:
    """VADER-style ``neg, neu, pos`` shares and ``compound`` score of each text.

    Shares divide pos, neg and the neutral-token count by their total;
    ``compound`` is the valence sum normalised into [-1, 1]. An empty text
    scores 0 everywhere. Emphasis counts; see ``emphatic_sums``.
    """
    s = emphatic_sums(texts, lexicon, text_col, key)
    total = F.col("pos_sum") + F.col("neg_sum") + F.col("neutral_tokens")

    def share(c):
        return F.coalesce(F.try_divide(c, total), F.lit(0.0))

    compound = F.col("valence_sum") / F.sqrt(F.col("valence_sum") * F.col("valence_sum") + F.lit(COMPOUND_ALPHA))
    return s.select(
        *key,
        share(F.col("neg_sum")).alias("neg"),
        share(F.col("neutral_tokens").cast("double")).alias("neu"),
        share(F.col("pos_sum")).alias("pos"),
        compound.alias("compound"),
    )
