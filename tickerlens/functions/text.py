"""Text expressions: HTML clean-up, tokens and sentences, all JVM-side regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of Unicode letters and apostrophes, lower-cased.
TOKEN_PATTERN = r"[\p{L}']+"

# A sentence ends after '.', '!' or '?' followed by white space or the end of the text.
SENTENCE_BREAK = r"(?<=[.!?])\s+"

# Entities decoded in page text, and what each becomes; '&amp;' is decoded last
# so that an escaped entity such as '&amp;lt;' becomes the text '&lt;'.
HTML_ENTITIES = [
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&nbsp;", " "),
    ("&middot;", "·"),
    ("&copy;", "©"),
    ("&amp;", "&"),
]

_BLOCKS = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
_TITLE = r"(?is)<title\b[^>]*>(.*?)</title\s*>"
_ARTICLE = r"(?is)<article(?:\s[^>]*)?>(.*?)</article\s*>"
_STORY = r"(?is)<div\s(?:[^>]*\s)?class\s*=\s*\"story\"[^>]*>(.*?)</div\s*>"


def words(text: Column) -> Column:
    """Array of word tokens as written; empty for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Array of lower-cased word tokens; empty for null text."""
    return F.transform(words(text), F.lower)


def spaced_words(text: Column) -> Column:
    """The tokens of ``words`` in one string with spaces between them, which reaches Python faster than an array."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}']+", " ")


def sentence_words(parts: Column) -> Column:
    """``spaced_words`` of each sentence, a line each."""
    return F.array_join(F.transform(parts, spaced_words), "\n")


def sentences(text: Column) -> Column:
    """Array of trimmed, non-empty sentences."""
    parts = F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK)
    return F.filter(F.transform(parts, lambda s: F.trim(s)), lambda s: F.length(s) > 0)


def strip_blocks(html: Column) -> Column:
    """Remove script, style and comment blocks together with their content."""
    return F.regexp_replace(F.coalesce(html, F.lit("")), _BLOCKS, "")


def page_text(fragment: Column) -> Column:
    """Visible text of an HTML fragment: tags become spaces, entities decode, spaces collapse."""
    out = F.regexp_replace(fragment, r"<[^>]*>", " ")
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(out, r"[\s\pZ]+", " "))


def first_title(cleaned: Column) -> Column:
    return F.regexp_extract(cleaned, _TITLE, 1)


def first_story(cleaned: Column) -> Column:
    """Content of the first ``<article>``, else of the first ``<div class="story">``, else ''."""
    article = F.regexp_extract(cleaned, _ARTICLE, 1)
    story = F.regexp_extract(cleaned, _STORY, 1)
    # An empty extract is either an empty element or no element; only then test for presence.
    return (
        F.when(article != "", article)
        .when(cleaned.rlike(_ARTICLE), F.lit(""))
        .when(story != "", story)
        .otherwise(F.lit(""))
    )


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL without a leading ``www.``; empty when there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)", 1))
    return F.regexp_replace(host, r"^www\.", "")
