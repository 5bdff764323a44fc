"""Rating and movie jobs: ingest, splits, similarity, neighbours and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.hashing import unit_hash_sql
from driftwood.operators import recommend as R
from driftwood.operators.arrayindex import ArrayIndexer, multi_hot
from driftwood.operators.sampling import hash_split
from driftwood.runtime import run_dir
from driftwood.sources.files import MALFORMED, read_csv, write_csv, write_table
from driftwood.sources.tables import SCHEMAS, read_table

SPLIT_SEED = 17
TEST_FRACTION = 0.2


def ingested_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid rating per (user_id, movie_id)."""
    return R.latest_ratings(read_table(spark, root, "ratings"))


def ingest_ratings(raw: DataFrame, base: str, current: str | None = None) -> DataFrame:
    """Store the latest valid rating per pair under ``base`` and set invalid ratings aside.

    ``current`` names an earlier merged ratings table to merge into; it is
    left as it is.
    """
    spark = raw.sparkSession
    broken = ~R.valid_rating()
    if MALFORMED in raw.columns:
        broken = broken | F.col(MALFORMED).isNotNull()
    write_table(raw.filter(broken), f"{base}/quarantine")
    existing = spark.read.schema(SCHEMAS["ratings"]).parquet(current) if current else None
    merged = R.upsert_ratings(existing, raw.filter(~broken).select(*SCHEMAS["ratings"].names))
    write_table(merged, f"{base}/ratings")
    return spark.read.parquet(f"{base}/ratings").select(*SCHEMAS["ratings"].names)


def rating_ingest(spark: SparkSession, root: str, out: str | None = None,
                  current: str | None = None) -> DataFrame:
    """Quarantine invalid ratings and upsert the latest valid rating per pair."""
    return ingest_ratings(read_table(spark, root, "ratings"), out or run_dir(spark, "rating_ingest"), current)


def rating_csv_ingest(spark: SparkSession, export: str, out: str | None = None) -> DataFrame:
    """The same for a CSV export with a header; hands the ratings on as headerless CSV and reads them by position."""
    base = out or run_dir(spark, "rating_csv_ingest")
    merged = ingest_ratings(read_csv(spark, export, SCHEMAS["ratings"], malformed=True), base)
    path = write_csv(merged, f"{base}/ratings_csv", header=False)
    return read_csv(spark, path, SCHEMAS["ratings"], header=False, multi_line=False)


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Merged ratings with an 80/20 train/test column keyed by the pair."""
    return hash_split(ingested_ratings(spark, root), ["user_id", "movie_id"], TEST_FRACTION, SPLIT_SEED)


def rating_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 train/test assignment per rated pair."""
    return split_ratings(spark, root).select("user_id", "movie_id", "split")


def movie_item_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity and co-rater count for every co-rated movie pair."""
    return R.item_similarity(ingested_ratings(spark, root))


def similar_movies(spark: SparkSession, root: str, min_score: float = 0.95,
                   min_strength: int = 10) -> DataFrame:
    """Ten most similar qualifying movies per movie, with titles."""
    sims = R.item_similarity(ingested_ratings(spark, root))
    return R.similar_items(sims, read_table(spark, root, "movies"), min_score, min_strength, 10)


def item_cf_predictions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Neighbour prediction of every stored rating from the user's other ratings."""
    r = ingested_ratings(spark, root).select("user_id", "movie_id", "rating")
    return R.predict_item_cf_rated(r, k).select("user_id", "movie_id", "rating", "prediction")


def genre_index_model(spark: SparkSession, root: str):
    """Fit genre indices on ratings right-joined to movies; returns (model, movies with genres)."""
    movies = read_table(spark, root, "movies").withColumn("genres", R.split_genres())
    rated = ingested_ratings(spark, root).select("movie_id")
    joined = rated.join(movies, on="movie_id", how="right")
    model = ArrayIndexer(inputCol="genres", outputCol="genre_idx").fit(joined)
    return model, movies


def movie_genre_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ranked genre indices and a multi-hot vector per movie."""
    model, movies = genre_index_model(spark, root)
    width = len(model.getLabels())
    out = model.transform(movies.select("movie_id", "genres"))
    return out.withColumn("multi_hot", multi_hot("genre_idx", width)).select(
        "movie_id", "genres", "genre_idx", "multi_hot")


def movie_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rating count and mean per movie, unrated movies included."""
    return R.movie_rating_stats(ingested_ratings(spark, root), read_table(spark, root, "movies")).select(
        "movie_id", "title", "genres", "n_ratings", "mean_rating")


def genre_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Movies, ratings and mean rating per genre."""
    return R.genre_rating_stats(ingested_ratings(spark, root), read_table(spark, root, "movies"))


def genre_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    """How much more often two genres share movies, and users, than chance would have it."""
    return R.genre_pair_stats(ingested_ratings(spark, root), read_table(spark, root, "movies"))


def movie_raters_approx(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct raters per movie over valid rating rows (HyperLogLog++)."""
    r = read_table(spark, root, "ratings").filter(R.valid_rating())
    return r.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("raters"))


# ---------------------------------------------------------------- result SQL (DuckDB)

_RATINGS = """
valid AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0 AND 5
), merged AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
  FROM valid GROUP BY 1, 2
), pairs AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.rating * b.rating) AS ab,
         sum(a.rating * a.rating) AS aa, sum(b.rating * b.rating) AS bb, count(*) AS strength
  FROM merged a JOIN merged b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
), sims AS (
  SELECT movie_a, movie_b, CASE WHEN aa * bb = 0 THEN NULL ELSE ab / (sqrt(aa) * sqrt(bb)) END AS score, strength
  FROM pairs
)"""

RATING_INGEST_SQL = f"WITH {_RATINGS} SELECT user_id, movie_id, rating, rated_at FROM merged"

RATING_SPLIT_SQL = f"""WITH {_RATINGS}
SELECT user_id, movie_id,
  CASE WHEN {unit_hash_sql(SPLIT_SEED, 'user_id', 'movie_id')} < {TEST_FRACTION} THEN 'test' ELSE 'train' END AS split
FROM merged"""

MOVIE_ITEM_SIMILARITY_SQL = f"WITH {_RATINGS} SELECT movie_a, movie_b, score, strength FROM sims"

SIMILAR_MOVIES_SQL = f"""WITH {_RATINGS}, both_ AS (
  SELECT movie_a AS movie_id, movie_b AS other, score, strength FROM sims
  UNION ALL SELECT movie_b, movie_a, score, strength FROM sims
), q AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, strength DESC, other) AS rk
  FROM both_ WHERE score > 0.95 AND strength > 10
)
SELECT q.movie_id, CAST(rk AS INTEGER) AS rank, other AS similar_movie_id, m.title AS similar_title,
       score, strength
FROM q LEFT JOIN movies m ON m.movie_id = q.other WHERE rk <= 10"""

ITEM_CF_PREDICTIONS_SQL = f"""WITH {_RATINGS}, cand AS (
  SELECT q.user_id, q.movie_id, n.movie_id AS nb, n.rating AS rn, s.score
  FROM merged q JOIN merged n ON n.user_id = q.user_id AND n.movie_id <> q.movie_id
  JOIN sims s ON s.movie_a = least(q.movie_id, n.movie_id) AND s.movie_b = greatest(q.movie_id, n.movie_id)
  WHERE s.score > 0
), top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY score DESC, nb) AS rk FROM cand)
  WHERE rk <= 20
), pred AS (
  SELECT user_id, movie_id, sum(score * rn) / sum(score) AS prediction FROM top GROUP BY 1, 2
)
SELECT m.user_id, m.movie_id, m.rating, p.prediction FROM merged m LEFT JOIN pred p USING (user_id, movie_id)"""

MOVIE_GENRE_VECTORS_SQL = f"""WITH {_RATINGS}, mv AS (
  SELECT movie_id, string_split(genres, '|') AS genres FROM movies
), per AS (
  SELECT mv.movie_id, greatest(count(r.movie_id), 1) AS w FROM mv LEFT JOIN merged r USING (movie_id) GROUP BY 1
), freq AS (
  SELECT g, sum(w) AS n FROM (SELECT DISTINCT mv.movie_id, unnest(genres) AS g FROM mv) x JOIN per USING (movie_id)
  GROUP BY g
), idx AS (SELECT g, CAST(row_number() OVER (ORDER BY n DESC, g) - 1 AS INTEGER) AS i FROM freq
), lk AS (SELECT map(list(g), list(i)) AS m, count(*) AS v FROM idx
), gi AS (
  SELECT mv.movie_id, mv.genres, list_transform(mv.genres, lambda x: m[x]) AS genre_idx, v FROM mv, lk
)
SELECT movie_id, genres, genre_idx,
  list_transform(range(0, v), lambda j: CAST(CASE WHEN list_contains(genre_idx, j) THEN 1 ELSE 0 END AS INTEGER))
    AS multi_hot
FROM gi"""

MOVIE_RATING_SUMMARY_SQL = f"""WITH {_RATINGS}
SELECT m.movie_id, m.title, m.genres, count(r.movie_id) AS n_ratings, avg(r.rating) AS mean_rating
FROM movies m LEFT JOIN merged r USING (movie_id) GROUP BY 1, 2, 3"""

GENRE_RATING_SUMMARY_SQL = f"""WITH {_RATINGS}, g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
), per AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM merged GROUP BY 1)
SELECT genre, count(*) AS n_movies, coalesce(sum(n), 0)::BIGINT AS n_ratings, sum(s) / sum(n) AS mean_rating
FROM g LEFT JOIN per USING (movie_id) GROUP BY genre"""


GENRE_PAIR_LIFT_SQL = f"""WITH {_RATINGS}, g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
), u AS (SELECT DISTINCT user_id, genre FROM merged JOIN g USING (movie_id)),
gn AS (SELECT genre, count(*) AS n FROM g GROUP BY 1), un AS (SELECT genre, count(*) AS n FROM u GROUP BY 1),
gp AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n FROM g a JOIN g b USING (movie_id) GROUP BY 1, 2),
up AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n FROM u a JOIN u b USING (user_id) GROUP BY 1, 2)
SELECT a.genre AS genre_a, b.genre AS genre_b, coalesce(gp.n, 0) AS n_movies,
  coalesce(gp.n, 0) * (SELECT count(*) FROM movies) / (a.n * b.n) AS movie_lift, coalesce(up.n, 0) AS n_users,
  coalesce(up.n, 0) * (SELECT count(DISTINCT user_id) FROM u) / (ua.n * ub.n) AS user_lift
FROM gn a JOIN gn b ON a.genre < b.genre LEFT JOIN gp ON gp.genre_a = a.genre AND gp.genre_b = b.genre
LEFT JOIN up ON up.genre_a = a.genre AND up.genre_b = b.genre
LEFT JOIN un ua ON ua.genre = a.genre LEFT JOIN un ub ON ub.genre = b.genre"""


def rating_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Set-aside rating events per day and reason (null, NaN, below 0, above 5)."""
    r = read_table(spark, root, "ratings")
    rating = F.col("rating")
    reason = (F.when(rating.isNull(), "null").when(F.isnan(rating), "nan")
              .when(rating < 0, "below_range").when(rating > 5, "above_range"))
    return (r.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy(F.to_date("rated_at").alias("day"), "reason").agg(F.count(F.lit(1)).alias("n")))


RATING_QUARANTINE_SUMMARY_SQL = """
SELECT CAST(rated_at AS DATE) AS day,
  CASE WHEN rating IS NULL THEN 'null' WHEN isnan(rating) THEN 'nan'
       WHEN rating < 0 THEN 'below_range' ELSE 'above_range' END AS reason,
  count(*) AS n
FROM ratings
WHERE rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 5
GROUP BY 1, 2"""
