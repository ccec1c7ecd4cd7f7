"""DuckDB SQL fragments that restate the core tables, for reference queries over the raw tables.

They mirror the library's definitions so a query can be checked against an
independent engine; the library itself never runs them.
"""

# Valid raw copies with their parsed date and instant, then the latest copy per bar.
CLEAN_BARS_CTE = r"""
valid_copies AS (
  SELECT ticker,
         CAST(try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         TRY_CAST(bar_time AS TIMESTAMPTZ) AS bar_ts,
         open, high, low, close, volume, dividends, stock_splits, fetched_at
  FROM price_bars
  WHERE regexp_matches(substr(bar_time, 1, 10), '^\d{4}-\d{2}-\d{2}$')
    AND try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') IS NOT NULL
    AND TRY_CAST(bar_time AS TIMESTAMPTZ) IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL
),
clean AS (
  SELECT ticker, date, bar_ts, open, high, low, close, volume, dividends, stock_splits, fetched_at
  FROM valid_copies
  QUALIFY row_number() OVER (PARTITION BY ticker, date
     ORDER BY fetched_at DESC, close DESC, open DESC, high DESC, low DESC, volume DESC,
              dividends DESC, stock_splits DESC) = 1
)"""

# The feature table over the clean bars.
FEATURES_CTE = CLEAN_BARS_CTE + r""",
derived AS (
  SELECT ticker, date, open, high, low, close, volume,
         CASE WHEN open = 0 THEN NULL ELSE (close - open) / open END AS open_close_change,
         high - low AS max_day_change,
         lag(close) OVER w AS lag_close,
         close - lag(close) OVER w AS daily_change,
         avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_close,
         CAST(CASE WHEN dividends > 0 THEN 1 ELSE 0 END AS INTEGER) AS dividend,
         CAST(CASE WHEN stock_splits <> 1 THEN 1 ELSE 0 END AS INTEGER) AS stock_split
  FROM clean
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
features AS (
  SELECT * FROM derived
  WHERE open_close_change IS NOT NULL AND NOT isnan(open_close_change)
    AND lag_close IS NOT NULL AND daily_change IS NOT NULL AND moving_avg_close IS NOT NULL
)"""

# Feature rows ranked and split 80/20 per ticker.
SPLIT_CTE = FEATURES_CTE + r""",
split AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY ticker) AS n_rows,
         CAST(floor(count(*) OVER (PARTITION BY ticker) * 0.8) AS BIGINT) AS n_train
  FROM features
)"""

# Usable listed tickers, first entry kept, numbered in document order.
UNIVERSE_CTE = r"""
normalized AS (
  SELECT upper(trim(ticker)) AS ticker, doc_pos, entry_key, cik, title FROM universe
  WHERE ticker IS NOT NULL AND length(trim(ticker)) > 0
),
kept AS (
  SELECT * FROM normalized QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY doc_pos) = 1
),
listed AS (
  SELECT CAST(row_number() OVER (ORDER BY doc_pos) - 1 AS INTEGER) AS position, ticker, doc_pos, entry_key, cik, title
  FROM kept
)"""

# Backtest weekdays of the 31 days ending 2024-12-31 and the first ten listed tickers.
BACKTEST_CTE = UNIVERSE_CTE + "," + FEATURES_CTE.lstrip() + r""",
as_of_dates AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
),
history AS (
  SELECT a.as_of, f.*, l.position
  FROM features f JOIN listed l ON f.ticker = l.ticker AND l.position < 10
  JOIN as_of_dates a ON f.date <= a.as_of
),
history_split AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of, ticker ORDER BY date) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY as_of, ticker) AS n_rows
  FROM history
)"""

# Ingested hits: one per hit_id with the resolved publication date.
HITS_CTE = r"""
hit_copies AS (
  SELECT *, trim(published_text) AS t, timezone('UTC', searched_at) AS searched_utc,
         TRY_CAST(regexp_extract(trim(published_text), '^(\d+) ', 1) AS BIGINT) AS n
  FROM (SELECT * FROM news_hits QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY searched_at) = 1)
),
hits AS (
  SELECT hit_id, ticker, link, media, title, published_text,
    CASE
      WHEN regexp_matches(t, '^\d+ mins ago$') THEN CAST(searched_utc - to_minutes(n) AS DATE)
      WHEN regexp_matches(t, '^\d+ hours ago$') THEN CAST(searched_utc - to_hours(n) AS DATE)
      WHEN regexp_matches(t, '^(1 day|\d+ days) ago$') THEN CAST(searched_utc - to_days(CAST(n AS INTEGER)) AS DATE)
      WHEN regexp_matches(t, '^[A-Z][a-z]{2} \d{1,2}, \d{4}$') THEN CAST(try_strptime(t, '%b %d, %Y') AS DATE)
    END AS published_date,
    searched_at
  FROM hit_copies
)"""

# Stored sentiment marks: readable lines resolved to the first value written per (ticker, date).
MARKS_CTE = r"""
mark_lines AS (
  SELECT line_no, ticker, sentiment,
    COALESCE(
      CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_matches(date_text, '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END
    ) AS date
  FROM sentiment_marks
),
marks AS (
  SELECT ticker, date, arg_min(sentiment, line_no) AS sentiment, min(line_no) AS line_no, count(*) AS writes,
         min(sentiment) <> max(sentiment) AS conflicting
  FROM mark_lines WHERE date IS NOT NULL GROUP BY ticker, date
)"""

# Page text extraction: blocks removed, first title and story, tags to spaces, entities decoded.
_TEXT = r"""trim(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(
      regexp_replace({x}, '<[^>]*>', ' ', 'g'),
      '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&middot;', '·'), '&copy;', '©'),
      '&amp;', '&'), '[\s\pZ]+', ' ', 'g'))"""

PAGES_CTE = r"""
page_blocks AS (
  SELECT page_id, url, fetched_at, http_status,
         http_status = 200 AND html IS NOT NULL AND length(html) > 0 AS ok,
         regexp_replace(coalesce(html, ''), '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->', '', 'g') AS cleaned
  FROM article_pages
),
pages AS (
  SELECT page_id, url, fetched_at, http_status, coalesce(ok, false) AS ok,
    regexp_replace(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '^www\.', '') AS media_host,
    CASE WHEN ok THEN """ + _TEXT.format(x=r"regexp_extract(cleaned, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1)") + r""" ELSE '' END AS title,
    CASE WHEN ok THEN """ + _TEXT.format(x=r"""CASE
        WHEN regexp_matches(cleaned, '(?is)<article(?:\s[^>]*)?>(.*?)</article\s*>') THEN regexp_extract(cleaned, '(?is)<article(?:\s[^>]*)?>(.*?)</article\s*>', 1)
        WHEN regexp_matches(cleaned, '(?is)<div\s(?:[^>]*\s)?class\s*=\s*"story"[^>]*>(.*?)</div\s*>') THEN regexp_extract(cleaned, '(?is)<div\s(?:[^>]*\s)?class\s*=\s*"story"[^>]*>(.*?)</div\s*>', 1)
        ELSE '' END""") + r""" ELSE '' END AS body
  FROM page_blocks
)"""

# One article per (ticker, link) with the text of its latest successful download.
ARTICLES_CTE = HITS_CTE + "," + PAGES_CTE.lstrip() + r""",
first_hits AS (
  SELECT ticker, link, media, title AS headline FROM hits
  QUALIFY row_number() OVER (PARTITION BY ticker, link ORDER BY published_date ASC NULLS LAST, hit_id) = 1
),
pair_stats AS (SELECT ticker, link, min(published_date) AS date, count(*) AS n_hits FROM hits GROUP BY ticker, link),
good_pages AS (
  SELECT url, page_id, title, body FROM pages WHERE ok
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
articles AS (
  SELECT s.ticker, s.link, s.date, f.media, f.headline, g.url IS NOT NULL AS fetched, g.page_id,
         coalesce(g.title, '') AS title, coalesce(g.body, '') AS body, s.n_hits
  FROM pair_stats s JOIN first_hits f USING (ticker, link) LEFT JOIN good_pages g ON s.link = g.url
)"""

# Five-sentence extractive summaries of the article bodies.
SUMMARIES_CTE = ARTICLES_CTE + r""",
stops AS (SELECT term FROM lexicon WHERE kind = 'stop'),
sentence_lists AS (
  SELECT ticker, link, list_filter(list_transform(
           string_split(regexp_replace(body, '([.!?])\s+', '\1' || chr(1), 'g'), chr(1)), lambda x: trim(x)),
         lambda x: length(x) > 0) AS sents
  FROM articles
),
sentences AS (
  SELECT ticker, link, unnest(sents) AS sentence, unnest(generate_series(1, len(sents))) AS s
  FROM sentence_lists
),
sentence_tokens AS (
  SELECT ticker, link, s, unnest(list_transform(regexp_extract_all(sentence, '[\pL'']+'), lambda t: lower(t))) AS token FROM sentences
),
token_freq AS (
  SELECT ticker, link, token, count(*) AS freq FROM sentence_tokens
  WHERE token NOT IN (SELECT term FROM stops) GROUP BY ALL
),
sentence_sums AS (
  SELECT t.ticker, t.link, t.s, count(*) AS n_tokens, sum(f.freq) AS fsum
  FROM sentence_tokens t LEFT JOIN token_freq f USING (ticker, link, token) GROUP BY ALL
),
sentence_scores AS (
  SELECT se.ticker, se.link, se.s, se.sentence,
         CASE WHEN coalesce(ss.n_tokens, 0) = 0 THEN 0.0 ELSE coalesce(CAST(ss.fsum AS DOUBLE), 0.0) / ss.n_tokens END AS score
  FROM sentences se LEFT JOIN sentence_sums ss USING (ticker, link, s)
),
picked AS (
  SELECT ticker, link, count(*) AS n_sentences,
         string_agg(sentence, ' ' ORDER BY s) FILTER (WHERE r <= 5) AS summary
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, link ORDER BY score DESC, s) AS r FROM sentence_scores)
  GROUP BY ticker, link
),
summaries AS (
  SELECT a.ticker, a.link, a.date, a.body, CAST(coalesce(p.n_sentences, 0) AS INTEGER) AS n_sentences,
         coalesce(p.summary, '') AS summary
  FROM articles a LEFT JOIN picked p USING (ticker, link)
)"""

# Lexicon polarity class of each summary.
CLASSES_CTE = SUMMARIES_CTE + r""",
summary_tokens AS (
  SELECT ticker, link, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS i
  FROM (SELECT ticker, link, list_transform(regexp_extract_all(summary, '[\pL'']+'), lambda t: lower(t)) AS toks FROM summaries)
),
looked_up AS (
  SELECT t.ticker, t.link, t.i, l.kind, l.weight,
         lag(l.kind, 1) OVER w AS k1, lag(l.weight, 1) OVER w AS w1, lag(l.kind, 2) OVER w AS k2, lag(l.kind, 3) OVER w AS k3
  FROM summary_tokens t LEFT JOIN lexicon l ON t.token = l.term
  WINDOW w AS (PARTITION BY t.ticker, t.link ORDER BY t.i)
),
valences AS (
  SELECT ticker, link,
    CASE WHEN coalesce(k1 = 'negation', false) OR coalesce(k2 = 'negation', false) OR coalesce(k3 = 'negation', false)
         THEN b * -0.74 ELSE b END AS v
  FROM (SELECT *, CASE WHEN kind <> 'valence' OR kind IS NULL THEN NULL
                       WHEN k1 = 'booster' AND weight > 0 THEN weight + w1
                       WHEN k1 = 'booster' AND weight < 0 THEN weight - w1
                       ELSE weight END AS b FROM looked_up)
),
sums AS (
  SELECT ticker, link, coalesce(sum(v + 1) FILTER (WHERE v > 0), 0.0) AS pos,
         coalesce(sum(1 - v) FILTER (WHERE v < 0), 0.0) AS neg
  FROM valences GROUP BY ticker, link
),
classes AS (
  SELECT s.ticker, s.link, s.date, coalesce(p.pos, 0.0) AS pos, coalesce(p.neg, 0.0) AS neg,
    CASE WHEN coalesce(p.neg, 0.0) > coalesce(p.pos, 0.0) THEN 'negative'
         WHEN coalesce(p.pos, 0.0) > coalesce(p.neg, 0.0) THEN 'positive' ELSE 'neutral' END AS class
  FROM summaries s LEFT JOIN sums p USING (ticker, link)
)"""
