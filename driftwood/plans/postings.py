"""Job-posting jobs: validation, profiling, cleaning, splits and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.hashing import unit_hash_sql
from driftwood.functions.text import clean_posting, content_tokens
from driftwood.operators import quality
from driftwood.operators.sampling import hash_split, undersample
from driftwood.plans.sqlparts import chain_sql, finish_sql, tokens_sql
from driftwood.runtime import bounded_collect, materialize, run_dir, scalar
from driftwood.sources.files import MALFORMED, read_csv, read_partitioned, write_table
from driftwood.sources.tables import POSTING_COLUMNS, SCHEMAS, read_table

FLAGS = ["telecommuting", "has_company_logo", "has_questions", "fraudulent"]
FLAG_DOMAIN = {c: ["0", "1"] for c in FLAGS}
SPLIT_SEED = 1
TEST_FRACTION = 0.3
UNDERSAMPLE_SEED = 0
UNDERSAMPLE_FRACTIONS = {"1": 1.0, "0": 0.06}


def validated_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose four flags are each '0' or '1', one row per job_id."""
    raw = read_table(spark, root, "postings")
    return quality.filter_domain(raw, FLAG_DOMAIN).dropDuplicates(["job_id"])


def ingest_postings(raw: DataFrame, base: str) -> DataFrame:
    """Store valid postings of ``raw`` under ``base`` and set the rest aside with a reason."""
    reason = quality.domain_failure(FLAG_DOMAIN)
    if MALFORMED in raw.columns:
        reason = F.when(F.col(MALFORMED).isNotNull(), MALFORMED).otherwise(reason)
    checked = raw.withColumn("reason", reason)
    write_table(checked.filter(F.col("reason").isNotNull()), f"{base}/quarantine")
    valid = checked.filter(F.col("reason").isNull()).dropDuplicates(["job_id"]).select(*POSTING_COLUMNS)
    path = write_table(valid, f"{base}/postings")
    return read_partitioned(raw.sparkSession, path, valid.schema)


def posting_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate flags, store valid postings and quarantine the rest with a reason."""
    return ingest_postings(read_table(spark, root, "postings"), out or run_dir(spark, "posting_ingest"))


def posting_csv_ingest(spark: SparkSession, export: str, out: str | None = None) -> DataFrame:
    """The same for a CSV export, whose records may span lines; records that don't parse are set aside too."""
    raw = read_csv(spark, export, SCHEMAS["postings"], malformed=True)
    return ingest_postings(raw, out or run_dir(spark, "posting_csv_ingest"))


def posting_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null share of every posting column over all stored rows."""
    return quality.missing_profile(read_table(spark, root, "postings"))


def posting_sparse_columns(spark: SparkSession, root: str, max_missing: float = 0.01) -> DataFrame:
    """Null share per column over validated postings, and whether it is dropped."""
    return quality.sparse_columns(validated_postings(spark, root), max_missing)


def posting_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Genuine and fraudulent counts and shares among validated postings."""
    v = validated_postings(spark, root)
    total = v.count()
    return (v.groupBy("fraudulent").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("share", F.try_divide(F.col("n").cast("double"), F.lit(float(total)))))


def posting_text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case single-spaced words of title and description."""
    v = validated_postings(spark, root)
    return v.select("job_id", clean_posting("title").alias("title_clean"),
                    clean_posting("description").alias("description_clean"))


def posting_flag_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered index of each flag value."""
    return quality.frequency_index(validated_postings(spark, root), FLAGS).select(
        "column_name", "value", "frequency", "idx")


def posting_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """70/30 train/test assignment by job_id hash."""
    v = validated_postings(spark, root).select("job_id")
    return hash_split(v, ["job_id"], TEST_FRACTION, SPLIT_SEED)


def posting_undersample(spark: SparkSession, root: str) -> DataFrame:
    """All fraudulent postings and a keyed 6% sample of genuine ones."""
    v = validated_postings(spark, root).select("job_id", "fraudulent")
    return undersample(v, "fraudulent", UNDERSAMPLE_FRACTIONS, ["job_id"], UNDERSAMPLE_SEED)


def tokens_of(text: str) -> Column:
    """Content words of a posting's title or description, in order."""
    return content_tokens(clean_posting(text))


def posting_model_table(spark: SparkSession, root: str, max_missing: float = 0.01, out: str | None = None) -> DataFrame:
    """Store the table that fraud models train on: no sparse columns, text as words, flags as indices.

    Which further columns there are depends on the data, so they are two
    arrays: names and values.
    """
    path = out or run_dir(spark, "posting_model_table")
    valid = read_partitioned(spark, write_table(validated_postings(spark, root), f"{path}/valid"), SCHEMAS["postings"])
    kept = quality.drop_sparse_columns(valid, max_missing).columns
    others = [c for c in POSTING_COLUMNS if c in kept and c not in ("job_id", "title", "description", *FLAGS)]
    places = bounded_collect(quality.frequency_index(valid, FLAGS), 2 * len(FLAGS), "the flag values")
    index = {c: F.create_map(*[F.lit(x) for r in places if r["column_name"] == c for x in (r["value"], r["idx"])]) for c in FLAGS}
    strings = "array<string>"
    table = valid.select(
        "job_id", tokens_of("title").alias("title_tokens"), tokens_of("description").alias("description_tokens"),
        *[index[c][F.col(c)].cast("double").alias("label" if c == "fraudulent" else c) for c in FLAGS],
        F.array(*map(F.lit, others)).cast(strings).alias("other_columns"),
        F.array(*others).cast(strings).alias("other_values"))
    return read_partitioned(spark, write_table(table, f"{path}/model_table"), table.schema)


def posting_fraud_words(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed odds ratio of every word between fraudulent and genuine postings."""
    fraud = F.col("fraudulent") == "1"
    valid = materialize(validated_postings(spark, root).select(
        "fraudulent", F.array_union(tokens_of("title"), tokens_of("description")).alias("words")))
    n_fraud, n_all = scalar(valid, F.count(F.when(fraud, 1)), F.count(F.lit(1)))
    words = (valid.select("fraudulent", F.explode("words").alias("word")).groupBy("word")
             .agg(F.count(F.when(fraud, 1)).alias("n_fraud"), F.count(F.when(~fraud, 1)).alias("n_genuine")))

    def odds(n: str, total: int) -> Column:
        return (F.col(n) + 0.5) / (F.lit(total) - F.col(n) + 0.5)

    return words.withColumn("odds_ratio", odds("n_fraud", n_fraud) / odds("n_genuine", n_all - n_fraud))


_VALID_CTE = ("valid AS (SELECT DISTINCT * FROM postings WHERE "
              + " AND ".join(f"coalesce({c} IN ('0', '1'), false)" for c in FLAGS) + ")")

POSTING_INGEST_SQL = f"WITH {_VALID_CTE} SELECT * FROM valid"

POSTING_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_fraction FROM postings"
    for c in POSTING_COLUMNS)

POSTING_SPARSE_COLUMNS_SQL = f"WITH {_VALID_CTE}, prof AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_fraction FROM valid"
    for c in POSTING_COLUMNS) + ") SELECT column_name, null_fraction, null_fraction > 0.01 AS dropped FROM prof"

POSTING_CLASS_COUNTS_SQL = f"""WITH {_VALID_CTE}
SELECT fraudulent, count(*) AS n, count(*) / (SELECT count(*) FROM valid) AS share FROM valid GROUP BY 1"""

_CLEAN = finish_sql(chain_sql("{x}", ["[-.,!()\"''?;]", "[^A-Za-z0-9_]+"]))
POSTING_TEXT_CLEAN_SQL = f"""WITH {_VALID_CTE}
SELECT job_id, {_CLEAN.format(x='title')} AS title_clean,
       {_CLEAN.format(x='description')} AS description_clean FROM valid"""

POSTING_FLAG_INDEX_SQL = f"""WITH {_VALID_CTE}, c AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS frequency FROM valid GROUP BY {c}" for c in FLAGS)}
)
SELECT column_name, value, frequency,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS DOUBLE) AS idx
FROM c"""

POSTING_TRAIN_TEST_SPLIT_SQL = f"""WITH {_VALID_CTE}
SELECT job_id, CASE WHEN {unit_hash_sql(SPLIT_SEED, 'job_id')} < {TEST_FRACTION} THEN 'test' ELSE 'train' END AS split
FROM valid"""

POSTING_UNDERSAMPLE_SQL = f"""WITH {_VALID_CTE}
SELECT job_id, fraudulent FROM valid
WHERE (fraudulent = '1' AND {unit_hash_sql(UNDERSAMPLE_SEED, 'job_id')} < 1.0)
   OR (fraudulent = '0' AND {unit_hash_sql(UNDERSAMPLE_SEED, 'job_id')} < 0.06)"""


def posting_location_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Validated postings and fraud share per country code (first part of location)."""
    v = validated_postings(spark, root)
    country = F.nullif(F.trim(F.split(F.col("location"), ",").getItem(0)), F.lit(""))
    return (v.withColumn("country", country).groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.count(F.when(F.col("fraudulent") == "1", 1)).alias("n_fraudulent"))
            .withColumn("fraud_share", F.col("n_fraudulent") / F.col("n_postings")))


POSTING_LOCATION_BREAKDOWN_SQL = f"""WITH {_VALID_CTE}, c AS (
  SELECT nullif(trim(split_part(location, ',', 1)), '') AS country, fraudulent FROM valid)
SELECT country, count(*) AS n_postings, count(*) FILTER (WHERE fraudulent = '1') AS n_fraudulent,
       count(*) FILTER (WHERE fraudulent = '1') / count(*) AS fraud_share
FROM c GROUP BY country"""

_TITLE_WORDS, _DESCRIPTION_WORDS = (tokens_sql(_CLEAN.format(x=c)) for c in ("title", "description"))
_OTHERS = [c for c in POSTING_COLUMNS if c not in ("job_id", "title", "description", *FLAGS)]

POSTING_MODEL_TABLE_SQL = f"""WITH {_VALID_CTE}, idx AS ({POSTING_FLAG_INDEX_SQL}),
keep AS (SELECT {", ".join(f"count(*) FILTER ({c} IS NULL) <= 0.01 * count(*) AS {c}" for c in _OTHERS)} FROM valid)
SELECT job_id, {_TITLE_WORDS} AS title_tokens, {_DESCRIPTION_WORDS} AS description_tokens,
  {", ".join(f"(SELECT idx FROM idx WHERE column_name = '{c}' AND value = v.{c}) AS {'label' if c == 'fraudulent' else c}" for c in FLAGS)},
  list_filter([{", ".join(f"CASE WHEN keep.{c} THEN '{c}' END" for c in _OTHERS)}], lambda x: x IS NOT NULL) AS other_columns,
  list_transform(list_filter([{", ".join(f"{{'k': keep.{c}, 'v': v.{c}}}" for c in _OTHERS)}], lambda x: x.k), lambda x: x.v) AS other_values
FROM valid v, keep"""

POSTING_FRAUD_WORDS_SQL = f"""WITH {_VALID_CTE}, w AS (
  SELECT fraudulent, unnest(list_distinct(list_concat({_TITLE_WORDS}, {_DESCRIPTION_WORDS}))) AS word FROM valid
), n AS (SELECT word, count(*) FILTER (fraudulent = '1') AS n_fraud, count(*) FILTER (fraudulent = '0') AS n_genuine FROM w GROUP BY 1),
total AS (SELECT count(*) FILTER (fraudulent = '1') AS f, count(*) FILTER (fraudulent = '0') AS g FROM valid)
SELECT word, n_fraud, n_genuine,
  ((n_fraud + 0.5) / (f - n_fraud + 0.5)) / ((n_genuine + 0.5) / (g - n_genuine + 0.5)) AS odds_ratio FROM n, total"""
