"""Speech corpus jobs: page extraction, cleaning, word trends and word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.text import year_from_path
from driftwood.operators import corpus, pages
from driftwood.plans.sqlparts import CLEAN_SENTENCES_SQL, CLEAN_WORDS_SQL, STOP_LIST_SQL, YEAR_SQL, tokens_sql
from driftwood.runtime import materialize, run_dir
from driftwood.sources.files import read_corpus, read_partitioned, write_partitioned, write_table
from driftwood.sources.tables import read_table

LIST_START, LIST_END = '<ul class="speech-list">', "</ul>"
SECTION_START, SECTION_END = "<h3>", '<div class="pager">'


# ---------------------------------------------------------------- pages

def speech_sections(spark: SparkSession, root: str) -> DataFrame:
    """The section between the heading and the pager of every fetched page."""
    p = read_table(spark, root, "speech_pages")
    return pages.extract_section(p, SECTION_START, SECTION_END).select("page_id", "section")


def speech_index_links(spark: SparkSession, root: str) -> DataFrame:
    """Links listed in the speech list of each index page, in page order."""
    p = read_table(spark, root, "speech_pages").filter(F.col("url").contains("/index-"))
    return pages.extract_links(pages.latest_fetch(p), LIST_START, LIST_END)


def speech_pages_to_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One (url, year, title, body) per listed speech page, stored by year."""
    p = pages.latest_fetch(read_table(spark, root, "speech_pages"))
    links = pages.extract_links(p.filter(F.col("url").contains("/index-")), LIST_START, LIST_END)
    result = pages.pages_to_corpus(p, links)
    path = write_partitioned(result, out or run_dir(spark, "speech_corpus"), ["year"])
    return read_partitioned(spark, path, result.schema).select(result.columns)


SPEECH_SECTIONS_SQL = """
SELECT page_id,
  CASE WHEN strpos(html, '<h3>') > 0
        AND strpos(substr(html, strpos(html, '<h3>') + 4), '<div class="pager">') > 0
       THEN substr(html, strpos(html, '<h3>'),
                   strpos(substr(html, strpos(html, '<h3>') + 4), '<div class="pager">') + 3)
  END AS section
FROM speech_pages
"""

SPEECH_INDEX_LINKS_SQL = """
WITH idx AS (
  SELECT DISTINCT url, html FROM speech_pages WHERE contains(url, '/index-')
), region AS (
  SELECT url, substr(html, strpos(html, '<ul class="speech-list">') + 24) AS tail
  FROM idx WHERE strpos(html, '<ul class="speech-list">') > 0
), cut AS (
  SELECT url, substr(tail, 1, strpos(tail, '</ul>') - 1) AS region
  FROM region WHERE strpos(tail, '</ul>') > 0
), links AS (
  SELECT url, regexp_extract_all(region, '<a href="([^"]*)">', 1) AS hrefs FROM cut
)
SELECT url AS index_url, CAST(i AS INTEGER) AS position, hrefs[i] AS href
FROM links, range(1, len(hrefs) + 1) t(i)
"""

SPEECH_PAGES_TO_CORPUS_SQL = """
WITH latest AS (
  SELECT url, arg_max(html, (fetched_at, page_id)) AS html FROM speech_pages GROUP BY url
), region AS (
  SELECT url, substr(html, strpos(html, '<ul class="speech-list">') + 24) AS tail
  FROM latest WHERE contains(url, '/index-') AND strpos(html, '<ul class="speech-list">') > 0
), hrefs AS (
  SELECT DISTINCT unnest(regexp_extract_all(substr(tail, 1, strpos(tail, '</ul>') - 1),
                                           '<a href="([^"]*)">', 1)) AS href
  FROM region WHERE strpos(tail, '</ul>') > 0
), speech AS (
  SELECT url, html FROM latest
  WHERE regexp_extract(url, '[^/]*$') IN (SELECT href FROM hrefs)
), sec AS (
  SELECT url, substr(html, strpos(html, '<h3>'),
                     strpos(substr(html, strpos(html, '<h3>') + 4), '<div class="pager">') + 3) AS section
  FROM speech
  WHERE strpos(html, '<h3>') > 0
    AND strpos(substr(html, strpos(html, '<h3>') + 4), '<div class="pager">') > 0
), head AS (
  SELECT url, section, strpos(section, '</h3>') AS close,
         substr(section, 5, strpos(section, '</h3>') - 5) AS heading
  FROM sec WHERE strpos(section, '</h3>') > 0
)
SELECT url, CAST(right(heading, 4) AS INTEGER) AS year,
       substr(heading, 1, length(heading) - 6) AS title,
       substr(section, close + 5) AS body
FROM head WHERE regexp_matches(heading, ', [0-9]{4}$')
"""


# ---------------------------------------------------------------- corpus

def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return corpus.clean_corpus(read_table(spark, root, "speech_texts"))


def speech_corpus_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(path, year, clean_text) per file; the dated corpus is stored by year
    and undated files are set aside in a quarantine folder."""
    c = _corpus(spark, root)
    base = out or run_dir(spark, "speech_clean")
    dated = write_partitioned(c.filter(F.col("year").isNotNull()), f"{base}/corpus", ["year"])
    undated = write_table(c.filter(F.col("year").isNull()), f"{base}/quarantine")
    parts = [read_partitioned(spark, path, c.schema).select(c.columns) for path in (dated, undated)]
    return parts[0].unionByName(parts[1])


def speech_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """(path, year, content) of every speech file in a folder tree, empty ones included."""
    return read_corpus(spark, folder).select("path", year_from_path("path").alias("year"), "content")


def word_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each content word per year (2009 on)."""
    return corpus.word_counts(_corpus(spark, root)).select("year", "word", "count")


def word_period_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of yearly counts per four-year period."""
    stats = corpus.period_stats(corpus.word_counts(_corpus(spark, root)))
    return stats.select("period", "word", "n_years", "mean", "stddev")


def word_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Words whose count in the year after a period's gap beats mean + 2 sd."""
    # read for the baselines and for the comparison years; the corpus is tokenised once
    counts = materialize(corpus.word_counts(_corpus(spark, root)))
    return corpus.word_spikes(corpus.period_stats(counts), counts)


def word_spike_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every word spike with the speeches behind it and a quotation from each."""
    return corpus.spike_sources(materialize(word_spikes(spark, root)), _corpus(spark, root), speech_sentences(spark, root))


def _sentence_words(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every sentence, tokenised once for all that is counted from them."""
    return materialize(corpus.sentence_bags(corpus.sentences(read_table(spark, root, "speech_texts"))))


def speech_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sentences of every file, with their piece index."""
    return corpus.sentences(read_table(spark, root, "speech_texts"))


def token_marginals(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, token total and pair total over all sentences."""
    return corpus.token_marginals(_sentence_words(spark, root))


def sentence_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Same-sentence pair counts above 5."""
    return corpus.pair_counts(_sentence_words(spark, root))


def word_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    """Frequent pairs with conditional probability and lift above 3."""
    sw = _sentence_words(spark, root)
    return corpus.pair_lift(corpus.pair_counts(sw), corpus.token_marginals(sw))


def top_word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent same-sentence pairs."""
    return corpus.top_pairs(corpus.pair_counts(_sentence_words(spark, root)), 20)


_CORPUS_CTE = f"""
corpus AS (
  SELECT path, {YEAR_SQL} AS year, {CLEAN_WORDS_SQL} AS clean_text FROM speech_texts
), counts AS (
  SELECT year, w AS word, count(*) AS count
  FROM (SELECT year, unnest({tokens_sql('clean_text')}) AS w FROM corpus WHERE year >= 2009)
  GROUP BY year, w
), stats AS (
  SELECT 2009 + 4 * floor((year - 2009) / 4)::INTEGER AS period_start, word,
         count(*)::INTEGER AS n_years, avg(count) AS mean,
         CASE WHEN count(*) = 1 THEN max(count)::DOUBLE ELSE round(stddev_pop(count), 2) END AS stddev
  FROM counts GROUP BY 1, 2
)"""

SPEECH_CORPUS_CLEAN_SQL = f"WITH {_CORPUS_CTE} SELECT path, year, clean_text FROM corpus"
WORD_COUNTS_BY_YEAR_SQL = f"WITH {_CORPUS_CTE} SELECT year, word, count FROM counts"
WORD_PERIOD_STATS_SQL = f"""WITH {_CORPUS_CTE}
SELECT CAST(period_start AS VARCHAR) || '-' || CAST(period_start + 4 AS VARCHAR) AS period,
       word, n_years, mean, stddev FROM stats"""
WORD_SPIKES_SQL = f"""WITH {_CORPUS_CTE}
SELECT CAST(s.period_start AS VARCHAR) || '-' || CAST(s.period_start + 4 AS VARCHAR) AS period,
       (s.period_start + 5)::INTEGER AS compare_year, s.word, s.mean, s.stddev, c.count
FROM stats s JOIN counts c ON c.word = s.word AND c.year = s.period_start + 5
WHERE c.count > s.mean + 2 * s.stddev"""

_SENTENCE_CTE = f"""
split AS (
  SELECT path, string_split({CLEAN_SENTENCES_SQL}, '.') AS parts FROM speech_texts
), sents AS (
  SELECT path, CAST(i - 1 AS INTEGER) AS pos, trim(parts[i]) AS sentence
  FROM split, range(1, len(parts) + 1) t(i)
), kept AS (SELECT * FROM sents WHERE sentence <> ''
), sw AS (
  SELECT path, pos, w AS word, count(*) AS n
  FROM (SELECT path, pos, unnest({tokens_sql('sentence')}) AS w FROM kept)
  GROUP BY path, pos, w
), totals AS (
  SELECT sum(t)::BIGINT AS all_tokens, CAST(sum((t * t - q) / 2) AS BIGINT) AS all_pairs
  FROM (SELECT path, pos, sum(n) AS t, sum(n * n) AS q FROM sw GROUP BY path, pos)
), marg AS (
  SELECT word, sum(n)::BIGINT AS word_count, all_tokens, all_pairs
  FROM sw, totals GROUP BY word, all_tokens, all_pairs
), pairs AS (
  SELECT a.word AS "left", b.word AS "right", sum(a.n * b.n)::BIGINT AS pair_count
  FROM sw a JOIN sw b ON a.path = b.path AND a.pos = b.pos AND a.word < b.word
  GROUP BY 1, 2 HAVING sum(a.n * b.n) > 5
)"""

SPEECH_SENTENCES_SQL = f"WITH {_SENTENCE_CTE} SELECT path, pos, sentence FROM kept"
TOKEN_MARGINALS_SQL = f"WITH {_SENTENCE_CTE} SELECT word, word_count, all_tokens, all_pairs FROM marg"
SENTENCE_PAIR_COUNTS_SQL = f'WITH {_SENTENCE_CTE} SELECT "left", "right", pair_count FROM pairs'
WORD_PAIR_LIFT_SQL = f"""WITH {_SENTENCE_CTE}, scored AS (
  SELECT p."left", p."right", p.pair_count,
         p.pair_count / l.all_pairs AS p_ab,
         l.word_count / l.all_tokens AS p_a,
         r.word_count / l.all_tokens AS p_b
  FROM pairs p JOIN marg l ON l.word = p."left" JOIN marg r ON r.word = p."right")
SELECT "left", "right", pair_count, p_ab, p_ab / p_a AS p_b_given_a,
       p_ab / (p_a * p_b) AS lift, p_ab / (p_a * p_a) AS lift_left
FROM scored WHERE p_ab / (p_a * p_b) > 3"""
TOP_WORD_PAIRS_SQL = f"""WITH {_SENTENCE_CTE}
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, "left", "right") AS INTEGER) AS rank,
       "left", "right", pair_count
FROM pairs ORDER BY pair_count DESC, "left", "right" LIMIT 20"""


def speech_word_heavy_hitters(spark: SparkSession, root: str, n: int = 100,
                              capacity: int = 2000) -> DataFrame:
    """About the hundred most frequent content words (2009 on) from mergeable summaries."""
    from driftwood.functions.text import content_tokens
    from driftwood.operators.sketches import heavy_hitters
    words = (_corpus(spark, root).filter(F.col("year") >= 2009)
             .select(F.explode(content_tokens("clean_text")).alias("word")))
    return heavy_hitters(words, "word", n, capacity).select(F.col("value").alias("word"), "est_count")

WORD_SPIKE_SOURCES_SQL = f"""WITH {_CORPUS_CTE}, {_SENTENCE_CTE}, spikes AS ({WORD_SPIKES_SQL}), files AS (
  SELECT path, year, w AS word, count(*) AS n
  FROM (SELECT path, year, unnest({tokens_sql('clean_text')}) AS w FROM corpus) GROUP BY ALL
), said AS (
  SELECT path, w AS word, arg_min(sentence, pos) AS quote
  FROM (SELECT path, pos, sentence, unnest(string_split(sentence, ' ')) AS w FROM sents) GROUP BY ALL
)
SELECT s.period, s.word, f.path, s.compare_year, f.n, f.n / s.count AS share, said.quote
FROM spikes s JOIN files f ON f.word = s.word AND f.year = s.compare_year
LEFT JOIN said ON said.path = f.path AND said.word = s.word"""
