"""Article pages to article records: HTML text extraction and one record per (ticker, link)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import first_story, first_title, page_text, strip_blocks, url_host
from tickerlens.operators.polarity import text_classes, text_scores
from tickerlens.operators.summaries import summarize_texts

PAGE_COLUMNS = ["page_id", "url", "fetched_at", "ok", "media_host", "title", "body"]
#: What tells the downloads of a url apart and which is the latest.
DOWNLOAD = ["url", "fetched_at", "page_id"]
PAGE_CLASSES = "url string, fetched_at timestamp, page_id long, pos double, neg double, class string"
ARTICLE_COLUMNS = ["ticker", "link", "date", "media", "headline", "fetched", "page_id", "title", "body"]


def extract_pages(pages: DataFrame) -> DataFrame:
    """Headline and story text of every fetch attempt; failed fetches keep a row with empty text.

    Script, style and comment blocks are removed first (a script may hold a
    literal ``</p>``); the story is the first ``<article>``, else the first
    ``<div class="story">``. All of it is regular expressions in the JVM.
    """
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)
    cleaned = pages.select(
        "page_id", "url", "fetched_at", ok.alias("ok"),
        F.when(ok, strip_blocks(F.col("html"))).alias("cleaned"),
    )
    return cleaned.select(
        "page_id", "url", "fetched_at", "ok",
        url_host(F.col("url")).alias("media_host"),
        F.when(F.col("ok"), page_text(first_title(F.col("cleaned")))).otherwise(F.lit("")).alias("title"),
        F.when(F.col("ok"), page_text(first_story(F.col("cleaned")))).otherwise(F.lit("")).alias("body"),
    )


def latest_good_pages(extracted: DataFrame) -> DataFrame:
    """Per url, the successful download with the greatest fetch time (ties: greatest page_id)."""
    return (
        extracted.where(F.col("ok"))
        .groupBy("url")
        .agg(F.max_by(F.struct("page_id", "title", "body"), F.struct("fetched_at", "page_id")).alias("p"))
        .select("url", "p.*")
    )


def article_pairs(hits: DataFrame) -> DataFrame:
    """One row per (ticker, link): least resolved date, media and headline of its first hit, hit count.

    The first hit is the least hit_id among hits with the least date, or the
    least hit_id overall when no date resolves.
    """
    first_key = F.struct(F.col("published_date").isNull(), F.col("published_date"), F.col("hit_id"))
    return (
        hits.groupBy("ticker", "link")
        .agg(
            F.min("published_date").alias("date"),
            F.min_by(F.struct("media", "title"), first_key).alias("h"),
            F.count(F.lit(1)).alias("n_hits"),
        )
        .select("ticker", "link", "date", F.col("h.media").alias("media"), F.col("h.title").alias("headline"), "n_hits")
    )


def assemble_articles(hits: DataFrame, extracted: DataFrame) -> DataFrame:
    """Article records: each (ticker, link) with the text of its latest successful download.

    Links match page urls exactly. Unfetched articles have ``fetched`` false
    and empty title and body. Keeps ``n_hits`` for coverage counts.
    """
    pages = latest_good_pages(extracted)
    joined = article_pairs(hits).join(pages, F.col("link") == F.col("url"), "left")
    return joined.select(
        "ticker", "link", "date", "media", "headline",
        F.col("url").isNotNull().alias("fetched"),
        "page_id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("body", F.lit("")).alias("body"),
        "n_hits",
    )


def pages_of(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """The downloads of the given articles, so that no other page is cleaned or summarised."""
    return pages.join(pairs.select(F.col("link").alias("url")).distinct(), "url", "left_semi")


def page_summaries(extracted: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``n_sentences, summary`` of every successful download, with the columns of DOWNLOAD.

    The summary depends only on the page, so it is computed once per page
    however many tickers' searches found the link, and before downloads are
    compared, so that no full text is shuffled.
    """
    return summarize_texts(extracted.where(F.col("ok")), lexicon, DOWNLOAD, "body")


def with_page_values(pairs: DataFrame, per_page: DataFrame, missing: dict) -> DataFrame:
    """``ticker, link, date`` and columns of the link's latest download: those named in ``missing``, with the values of articles without one."""
    latest = per_page.groupBy("url").agg(F.max_by(F.struct(*missing), F.struct("fetched_at", "page_id")).alias("p")).select("url", "p.*")
    joined = pairs.join(latest, F.col("link") == F.col("url"), "left")
    return joined.select("ticker", "link", "date", *[F.coalesce(c, F.lit(v)).alias(c) for c, v in missing.items()])


def article_summaries(pairs: DataFrame, extracted: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each article's summary; '' where no download succeeded."""
    return with_page_values(pairs, page_summaries(extracted, lexicon), {"n_sentences": 0, "summary": ""})


def page_classes(extracted: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Polarity sums and class of every successful download, in the layout of PAGE_CLASSES."""
    return text_classes(page_summaries(extracted, lexicon), lexicon, DOWNLOAD)


def with_page_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Each article with the polarity sums and class of its latest download; neutral where none succeeded."""
    return with_page_values(pairs, classes, {"pos": 0.0, "neg": 0.0, "class": "neutral"})


def article_classes(pairs: DataFrame, extracted: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each article's polarity sums and class; neutral where no download succeeded."""
    return with_page_classes(pairs, page_classes(extracted, lexicon))


def article_scores(pairs: DataFrame, extracted: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each article's polarity shares and compound score; 0 where no download succeeded."""
    scores = text_scores(page_summaries(extracted, lexicon), lexicon, DOWNLOAD)
    return with_page_values(pairs, scores, dict.fromkeys(["neg", "neu", "pos", "compound"], 0.0))
