"""Rating cleanup, item similarity, neighbour predictions and blends."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.operators.corated import cell_similarity, strip_predictions
from driftwood.runtime import materialize

USER, ITEM, RATING = "user_id", "movie_id", "rating"


def valid_rating(lo: float = 0.0, hi: float = 5.0):
    r = F.col(RATING)
    return r.isNotNull() & ~F.isnan(r) & (r >= lo) & (r <= hi)


def latest_ratings(events: DataFrame) -> DataFrame:
    """One row per (user, item): the valid rating with the latest time (ties: largest rating).

    A max_by aggregate, so repeated and re-rated pairs are reduced map-side
    before the shuffle.
    """
    v = events.filter(valid_rating())
    best = F.max_by(F.struct(RATING, "rated_at"), F.struct("rated_at", RATING))
    return (v.groupBy(USER, ITEM).agg(best.alias("_b"))
            .select(USER, ITEM, F.col("_b.rating").alias(RATING), F.col("_b.rated_at").alias("rated_at")))


def upsert_ratings(current: DataFrame | None, events: DataFrame) -> DataFrame:
    """Merge new rating events into a merged ratings table; the latest valid rating wins.

    The current table already holds one winner per pair, so merging is the
    same max_by reduction over the union, and replaying events is harmless.
    """
    cols = [USER, ITEM, RATING, "rated_at"]
    both = events.select(*cols) if current is None else current.select(*cols).unionByName(events.select(*cols))
    return latest_ratings(both)


#: Pairs of one user's ratings that a task sums up.
PAIRS_PER_TASK = 4_000_000


def item_similarity(ratings: DataFrame) -> DataFrame:
    """Cosine similarity and co-rater count over common raters, per item pair a < b.

    There are far more pairs than ratings, so ratings travel and pairs do not:
    items are dealt to blocks, and every two blocks form a cell, which gets
    the ratings of both and sums up their pairs where they arise. The number
    of pairs decides how many blocks there are. A task's memory does not grow
    with the ratings, nor with those of one user.
    """
    tasks = int(pair_count(ratings) // PAIRS_PER_TASK) + 1
    blocks = math.isqrt(2 * tasks - 1)
    block, other = F.col("block"), F.col("other")
    lists = (ratings.filter(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
             .groupBy(F.col(USER).alias("user"), F.pmod(F.xxhash64(ITEM), F.lit(blocks)).cast("int").alias("block"))
             .agg(F.collect_list(ITEM).alias("items"), F.collect_list(F.col(RATING).cast("double")).alias("ratings")))
    cells = (lists.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select((F.least(block, other) * blocks + F.greatest(block, other)).alias("cell"), "block", "user", "items", "ratings")
             .repartition(tasks, "cell"))
    return cells.groupBy("cell").applyInArrow(cell_similarity, "movie_a long, movie_b long, score double, strength long")


def pair_count(ratings: DataFrame) -> int:
    """Number of pairs of ratings by one user."""
    count = F.count(F.lit(1))
    return int(ratings.groupBy(USER).agg((count * (count - 1) / 2).alias("n")).agg(F.sum("n")).first()[0] or 0)


def both_directions(sims: DataFrame) -> DataFrame:
    """(movie_id, other_id, score, strength) with each pair listed from both ends."""
    a = sims.select(F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("other_id"), "score", "strength")
    b = sims.select(F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("other_id"), "score", "strength")
    return a.unionByName(b)


def similar_items(sims: DataFrame, items: DataFrame, min_score: float = 0.95, min_strength: int = 10,
                  k: int = 10) -> DataFrame:
    """Top ``k`` qualifying neighbours per item with their titles."""
    q = both_directions(sims).filter((F.col("score") > min_score) & (F.col("strength") > min_strength))
    w = Window.partitionBy("movie_id").orderBy(F.col("score").desc(), F.col("strength").desc(),
                                               F.col("other_id").asc())
    top = q.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    titles = items.select(F.col(ITEM).alias("other_id"), F.col("title").alias("similar_title"))
    return top.join(titles, on="other_id", how="left").select(
        "movie_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("similar_movie_id"),
        "similar_title", "score", "strength")


#: Pairs of one user's ratings, counted from both ends, in a strip of items, and the fewest strips.
PAIRS_PER_STRIP, STRIPS = 24_000_000, 24


def predict_item_cf(queries: DataFrame, ratings: DataFrame, k: int = 20) -> DataFrame:
    """Similarity-weighted mean of the user's ratings of the k nearest rated items.

    ``queries`` holds (user_id, movie_id, ...); neighbours are the user's
    other rated items whose pair with the query item has a positive score in
    :func:`item_similarity` of ``ratings``. Null when the user has no such
    neighbour.

    Neither pairs nor similarities travel: items are dealt to strips, and each
    strip gets the ratings of all users who rated or ask for one of its items.
    That is all it takes to compare these items with every other one and to
    choose the neighbours. The number of pairs decides how many strips there
    are, which bounds the ratings that a task holds.
    """
    strips = max(STRIPS, int(2 * pair_count(ratings) // PAIRS_PER_STRIP) + 1)
    asked = queries.select(USER, ITEM, F.lit(None).cast("double").alias(RATING), F.lit(True).alias("asked"))
    rated = ratings.select(USER, ITEM, F.col(RATING).cast("double").alias(RATING), F.lit(False).alias("asked"))
    marked = (rated.unionByName(asked).filter(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
              .groupBy(USER, ITEM).agg(F.max(RATING).alias("rating"), F.max("asked").alias("asked"))
              .withColumn("strip", F.pmod(F.xxhash64(ITEM), F.lit(strips)).cast("int")))
    mark = F.struct("strip", F.col(ITEM).alias("item"), "rating", "asked")
    users = marked.groupBy(USER).agg(F.collect_list(mark).alias("marks"))
    known = F.filter("marks", lambda m: m["rating"].isNotNull())
    lists = users.select(F.col(USER).alias("user"), "marks", known["item"].alias("items"), known["rating"].alias("ratings"),
                         F.explode(F.array_distinct("marks.strip")).alias("strip"))
    own = F.filter("marks", lambda m: m["strip"] == F.col("strip"))
    dealt = (lists.select("strip", "user", "items", "ratings", own.alias("own"))
             .select("strip", "user", "items", "ratings", F.col("own.item").alias("own_items"),
                     F.col("own.rating").alias("own_ratings"), F.col("own.asked").alias("own_asked"))
             .repartition(strips, "strip"))
    pred = dealt.groupBy("strip").applyInArrow(lambda strip: strip_predictions(strip, k), f"{USER} long, {ITEM} long, prediction double")
    return queries.join(pred, on=[USER, ITEM], how="left")


def predict_item_cf_rated(ratings: DataFrame, k: int = 20) -> DataFrame:
    """Neighbour prediction of every stored rating from the same user's other ratings."""
    return predict_item_cf(ratings, ratings, k)


def split_genres(col: str = "genres", sep: str = "|"):
    """Separator-delimited names to an array, order kept."""
    import re
    return F.split(F.col(col), re.escape(sep), -1)


def movie_rating_stats(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Every item with its rating count (0 if none) and mean (null if none)."""
    per = ratings.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(RATING).alias("mean_rating"))
    return (items.join(per, on=ITEM, how="left")
            .withColumn("n_ratings", F.coalesce("n_ratings", F.lit(0)).cast("long")))


def genre_rating_stats(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Per genre: items listing it, their ratings and the mean rating."""
    per = ratings.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_n"), F.sum(RATING).alias("_s"))
    g = items.select(ITEM, F.explode(F.array_distinct(split_genres())).alias("genre"))
    j = g.join(per, on=ITEM, how="left")
    return j.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_ratings"),
        F.try_divide(F.sum("_s"), F.sum("_n").cast("double")).alias("mean_rating"))


def blend(a, b, weight_b: float):
    """weight_b * b + (1 - weight_b) * a; the other side alone when one is null."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    mixed = F.lit(weight_b) * b + F.lit(1.0 - weight_b) * a
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(mixed)


def explained(recommended: DataFrame, ratings: DataFrame, sims: DataFrame, movies: DataFrame, min_score: float = 0.95,
              min_strength: int = 10) -> DataFrame:
    """``recommended`` (user, rank, item) with the most similar item that the user liked.

    A user likes an item rated no worse than the mean of their ratings. Liked
    items meet the user's few recommendations first and only then the table of
    similar pairs, so popular items do not multiply.
    """
    because = F.col("because_movie_id")
    means = ratings.groupBy(USER).agg(F.avg(RATING).alias("mean"))
    liked = (ratings.join(means, USER).filter(F.col(RATING) >= F.col("mean"))
             .select(USER, F.col(ITEM).alias("because_movie_id"), F.col(RATING).alias("because_rating")))
    strong = sims.filter((F.col("score") > min_score) & (F.col("strength") > min_strength))
    pairs = (recommended.select(USER, "rank", ITEM).join(liked, USER)
             .withColumn("movie_a", F.least(ITEM, because)).withColumn("movie_b", F.greatest(ITEM, because)).join(strong, ["movie_a", "movie_b"]))
    best = F.max(F.struct("score", "strength", (-because).alias("least"), "because_rating", "because_movie_id")).alias("best")
    found = pairs.groupBy(USER, "rank").agg(best).select(USER, "rank", "best.because_movie_id", "best.because_rating", "best.score")
    titles = movies.select(F.col(ITEM).alias("because_movie_id"), F.col("title").alias("because_title"))
    return (recommended.select(USER, "rank", ITEM).join(found, [USER, "rank"], "left").join(titles, "because_movie_id", "left")
            .select(USER, "rank", ITEM, "because_movie_id", "because_title", "because_rating", "score"))


def genre_pair_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Lift of every two different genres, over the movies that list both and the users who rated both.

    The sets of a movie and of a user, and the list of all genres, are
    bounded by the number of genres. Pairs that never meet have a count of 0.
    """
    listed = movies.select(ITEM, F.array_distinct(split_genres()).alias("genres"))
    rated = (ratings.select(USER, ITEM).join(listed, ITEM).select(USER, F.explode("genres").alias("genre"))
             .distinct().groupBy(USER).agg(F.collect_set("genre").alias("genres")))

    def counts(sets: DataFrame, name: str) -> tuple[DataFrame, DataFrame, int]:
        sets = materialize(sets.select(F.array_sort("genres").alias("genres")))
        single = sets.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias(name))
        return single, genre_pairs(sets).groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias(name)), sets.count()

    movie_single, movie_pairs, n_movies = counts(listed, "n_movies")
    user_single, user_pairs, n_users = counts(rated, "n_users")
    out = genre_pairs(movie_single.agg(F.array_sort(F.collect_list("genre")).alias("genres")))
    for single, pairs, name, lift, total in ((movie_single, movie_pairs, "n_movies", "movie_lift", n_movies),
                                             (user_single, user_pairs, "n_users", "user_lift", n_users)):
        for side in ("genre_a", "genre_b"):
            out = out.join(single.select(F.col("genre").alias(side), F.col(name).alias(f"{name}_{side}")), side, "left")
        out = out.join(pairs, ["genre_a", "genre_b"], "left").fillna(0, subset=[name])
        expected = F.col(f"{name}_genre_a") * F.col(f"{name}_genre_b")
        out = out.withColumn(lift, F.try_divide(F.col(name) * F.lit(float(total)), expected))
    return out.select("genre_a", "genre_b", "n_movies", "movie_lift", "n_users", "user_lift")


def genre_pairs(sets: DataFrame) -> DataFrame:
    """Every pair (genre_a, genre_b) of each sorted ``genres`` array."""
    pairs = F.flatten(F.transform("genres", lambda a, i: F.transform(
        F.slice("genres", i + 2, F.size("genres")), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return sets.select(F.explode(pairs).alias("pair")).select("pair.*")
