"""Keywords and extractive summaries of article text (word-frequency sentence scoring, after Luhn).

Each text is worked on in its own row, where it was read: Spark splits it into
sentences and tokens, and a small function picks the best of them. No token
becomes a row, so nothing is sorted or shuffled.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import sentence_words, sentences, spaced_words
from tickerlens.operators.shipping import ship_package

KEY = ["ticker", "link"]
KEYWORDS = 10
SUMMARY_SENTENCES = 5


def stop_terms(lexicon: DataFrame) -> DataFrame:
    """Stop words of the lexicon; a fixed-size table, safe to broadcast."""
    return lexicon.where(F.col("kind") == "stop").select(F.col("term").alias("token"), F.lit(True).alias("is_stop"))


def stop_words(lexicon: DataFrame) -> frozenset[str]:
    """The stop words themselves, for functions on single texts."""
    return frozenset(row.token for row in stop_terms(lexicon).select("token").collect())


def frequent_tokens(found: list[str], stops: frozenset[str], k: int) -> list[str]:
    """The ``k`` most frequent tokens that are not stop words, ties in code-point order."""
    counts = Counter(t for t in found if t not in stops)
    return sorted(counts, key=lambda t: (-counts[t], t))[:k]


def best_sentences(found: list[list[str]], stops: frozenset[str], n: int) -> list[int]:
    """The numbers of the ``n`` best sentences, given as their tokens, in text order."""
    counts = Counter(t for sentence in found for t in sentence if t not in stops)
    scores = [sum(counts[t] for t in sentence) / len(sentence) if sentence else 0.0 for sentence in found]
    return sorted(sorted(range(len(found)), key=lambda i: -scores[i])[:n])


def article_keywords(articles: DataFrame, lexicon: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` most frequent non-stop tokens of each article body, ties by token (code-point order)."""
    ship_package()
    stops = stop_words(lexicon)
    frequent = F.udf(lambda found: frequent_tokens(found.split(), stops, k), "array<string>", useArrow=True)
    return articles.select(*KEY, frequent(F.lower(spaced_words(F.col("body")))).alias("keywords"))


def summarize_texts(texts: DataFrame, lexicon: DataFrame, key=("url",), text_col: str = "body",
                    n: int = SUMMARY_SENTENCES) -> DataFrame:
    """Five-sentence extractive summary of each text: ``key``, ``n_sentences``, ``summary``.

    A token's frequency is its count in the whole text, stop terms excluded; a
    sentence scores the sum of its non-stop tokens' frequencies over its token
    count (0 without tokens). The best ``n`` sentences (ties to the earlier)
    are joined in text order; an empty text has the summary ''.
    """
    ship_package()
    stops = stop_words(lexicon)
    best = F.udf(lambda found: best_sentences([line.split() for line in found.split("\n")], stops, n), "array<int>", useArrow=True)
    split = texts.select(*key, sentences(F.col(text_col)).alias("sentences"))
    picked = split.withColumn("picked", best(F.lower(sentence_words(F.col("sentences")))))
    return picked.select(
        *key,
        F.size("sentences").alias("n_sentences"),
        F.array_join(F.transform("picked", lambda i: F.get("sentences", i)), " ").alias("summary"),
    )
