"""Tweet jobs: ingest, profiling, cleaning, sentiment, language and term tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.text import clean_tweet, remove_stop_words, split_tokens
from driftwood.operators import annotate, quality, textfeatures
from driftwood.operators.influence import mention_influence
from driftwood.plans.sqlparts import STOP_LIST_SQL
from driftwood.runtime import run_dir
from driftwood.sources.files import read_partitioned, write_table
from driftwood.sources.tables import SCHEMAS, read_table

TWEET_COLUMNS = [f.name for f in SCHEMAS["tweets"].fields]


def complete_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Tweets with no missing field, one row per tweet_id."""
    return quality.drop_incomplete(read_table(spark, root, "tweets")).dropDuplicates(["tweet_id"])


def tweet_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profile missing values, drop incomplete rows and repeats, store the rest."""
    raw = read_table(spark, root, "tweets")
    base = out or run_dir(spark, "tweet_ingest")
    write_table(quality.missing_profile(raw, nan=True, value_col="missing_fraction"), f"{base}/missing_profile")
    complete = quality.drop_incomplete(raw).dropDuplicates(["tweet_id"])
    path = write_table(complete, f"{base}/tweets")
    return read_partitioned(spark, path, complete.schema).select(*TWEET_COLUMNS)


def tweet_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows missing each column (null, or NaN in float columns)."""
    return quality.missing_profile(read_table(spark, root, "tweets"), nan=True, value_col="missing_fraction")


def cleaned_tweets(spark: SparkSession, root: str) -> DataFrame:
    """tweet_id, raw tweet, clean_text, all words and content tokens."""
    t = complete_tweets(spark, root).select("tweet_id", "tweet")
    t = t.withColumn("clean_text", clean_tweet("tweet")).withColumn("words", split_tokens("clean_text"))
    return t.withColumn("tokens", remove_stop_words("words"))


def tweet_text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text and content tokens per tweet."""
    return cleaned_tweets(spark, root).select("tweet_id", "clean_text", "tokens")


def scored_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tweets with lexicon score and sentiment, scored before stop-word removal."""
    lex = read_table(spark, root, "sentiment_lexicon")
    return annotate.sentiment_scores(cleaned_tweets(spark, root), "words", lex, "tweet_id")


def tweet_sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon score, three-way sentiment and two-way label per tweet."""
    s = scored_tweets(spark, root)
    return s.select("tweet_id", "score", "sentiment",
                    F.when(F.col("sentiment") == 1, 1).otherwise(2).cast("int").alias("label"))


def tweet_language(spark: SparkSession, root: str) -> DataFrame:
    """Language code per tweet from character-trigram profiles."""
    t = complete_tweets(spark, root).select("tweet_id", "tweet")
    return annotate.detect_language(t, "tweet", "tweet_id", read_table(spark, root, "language_samples"))


def english_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned English tweets with sentiment."""
    langs = tweet_language(spark, root).filter(F.col("lang") == "en").select("tweet_id")
    return scored_tweets(spark, root).join(langs, on="tweet_id", how="left_semi")


def tweet_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF of every term of every English tweet."""
    return textfeatures.tf_idf(english_tweets(spark, root), "tweet_id", "tokens")


def tweet_vocabulary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Term and document counts and vocabulary order over English tweets."""
    return textfeatures.vocabulary(english_tweets(spark, root), "tweet_id", "tokens")


def tweet_mention_influence(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with the number of others that mention them and their influence."""
    return mention_influence(read_table(spark, root, "tweets"))


def tweet_daily_users_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per calendar day of creation (HyperLogLog++)."""
    t = read_table(spark, root, "tweets")
    return (t.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("users")))


# ---------------------------------------------------------------- result SQL (DuckDB)

_COMPLETE = ("complete AS (SELECT DISTINCT * FROM tweets WHERE "
             + " AND ".join(f"{c} IS NOT NULL" for c in TWEET_COLUMNS) + ")")

_CLEAN_TWEET = "coalesce(tweet, '')"
for _p in ["\\[[^\\]\\n]*\\]", "https?://[^ \\t\\n\\x0B\\f\\r]+|www\\.[^ \\t\\n\\x0B\\f\\r]+", "<[^>\\n]*>+",
           "\\n", "[A-Za-z0-9_]*[0-9][A-Za-z0-9_]*", "@[A-Za-z0-9]+", "#", "[^A-Za-z0-9_]"]:
    _CLEAN_TWEET = f"regexp_replace({_CLEAN_TWEET}, '{_p}', ' ', 'g')"
_CLEAN_TWEET = f"lower(trim({_CLEAN_TWEET}))"

_CLEANED = f"""{_COMPLETE}, cleaned AS (
  SELECT tweet_id, tweet, {_CLEAN_TWEET} AS clean_text FROM complete
), words AS (
  SELECT *, list_filter(string_split(clean_text, ' '), lambda t: t <> '') AS words FROM cleaned
), toks AS (
  SELECT *, list_filter(words, lambda t: NOT list_contains({STOP_LIST_SQL}, lower(t))) AS tokens FROM words
)"""

TWEET_INGEST_SQL = f"WITH {_COMPLETE} SELECT * FROM complete"

TWEET_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_fraction FROM tweets"
    for c in TWEET_COLUMNS)

TWEET_TEXT_CLEAN_SQL = f"WITH {_CLEANED} SELECT tweet_id, clean_text, tokens FROM toks"

_SCORED = f"""{_CLEANED}, pos AS (
  SELECT tweet_id, words[i] AS w, CASE WHEN i > 1 THEN words[i - 1] END AS prev
  FROM toks, range(1, len(words) + 1) r(i)
), hits AS (
  SELECT tweet_id, avg(polarity * CASE WHEN prev IN ('not', 'no') THEN -1.0 ELSE 1.0 END) AS score
  FROM pos JOIN sentiment_lexicon l ON l.word = pos.w GROUP BY tweet_id
), scored AS (
  SELECT t.tweet_id, coalesce(h.score, 0.0) AS score FROM toks t LEFT JOIN hits h USING (tweet_id)
)"""

TWEET_SENTIMENT_SCORES_SQL = f"""WITH {_SCORED}
SELECT tweet_id, score,
  CAST(CASE WHEN score > 0 THEN 1 WHEN score < 0 THEN 2 ELSE 0 END AS INTEGER) AS sentiment,
  CAST(CASE WHEN score > 0 THEN 1 ELSE 2 END AS INTEGER) AS label
FROM scored"""

_LANG = f"""{_COMPLETE}, s AS (SELECT lang, lower(text) AS t FROM language_samples
), sg AS (SELECT lang, substring(t, i, 3) AS g FROM s, range(1, length(t) - 1) r(i)
), prof AS (SELECT lang, g, count(*) AS c FROM sg GROUP BY 1, 2
), tot AS (SELECT lang, sum(c) AS n FROM prof GROUP BY 1
), v AS (SELECT count(DISTINCT g) AS v FROM prof
), tw AS (SELECT tweet_id, lower(tweet) AS t FROM complete
), tg AS (SELECT tweet_id, substring(t, i, 3) AS g FROM tw, range(1, length(t) - 1) r(i)
), sc AS (
  SELECT tg.tweet_id, tot.lang, sum(ln((coalesce(p.c, 0) + 1) / (tot.n + v.v))) AS score
  FROM tg CROSS JOIN tot CROSS JOIN v LEFT JOIN prof p ON p.lang = tot.lang AND p.g = tg.g
  GROUP BY 1, 2
), best AS (
  SELECT tweet_id, lang FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY score DESC, lang) AS rn FROM sc) WHERE rn = 1
), langs AS (
  SELECT tw.tweet_id, CASE WHEN length(tw.t) < 3 THEN 'und' ELSE best.lang END AS lang
  FROM tw LEFT JOIN best USING (tweet_id)
)"""

TWEET_LANGUAGE_SQL = f"WITH {_LANG} SELECT tweet_id, lang FROM langs"

_EN_TF = f"""{_LANG}, en AS (SELECT tweet_id FROM langs WHERE lang = 'en'
), {_CLEANED.replace(_COMPLETE + ', ', '', 1)}, docs AS (
  SELECT toks.tweet_id, tokens FROM toks JOIN en USING (tweet_id)
), tf AS (
  SELECT tweet_id, term, count(*) AS tf FROM (SELECT tweet_id, unnest(tokens) AS term FROM docs) GROUP BY 1, 2
), dfs AS (SELECT term, count(*) AS df, sum(tf) AS term_count FROM tf GROUP BY term)"""

TWEET_TFIDF_SQL = f"""WITH {_EN_TF}
SELECT tweet_id, term, tf, df, tf * ln(((SELECT count(*) FROM docs) + 1) / (df + 1.0)) AS tfidf
FROM tf JOIN dfs USING (term)"""

TWEET_VOCABULARY_STATS_SQL = f"""WITH {_EN_TF}
SELECT term, term_count::BIGINT AS term_count, df AS doc_count,
  CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS vocab_index
FROM dfs"""
