"""Corpus statistics: yearly word counts, period baselines, spikes and pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.text import (clean_sentences, clean_words, content_tokens,
                                      period_label, period_start, year_from_path)
from driftwood.operators.columns import top_n


def clean_corpus(texts: DataFrame) -> DataFrame:
    """(path, content) files to (path, year, clean_text)."""
    return texts.select("path", year_from_path("path").alias("year"),
                        clean_words(F.coalesce(F.col("content"), F.lit(""))).alias("clean_text"))


def word_counts(corpus: DataFrame, min_year: int = 2009) -> DataFrame:
    """Occurrences of each non-stop word per year, for years >= ``min_year``."""
    return (corpus.filter(F.col("year") >= min_year)
            .select("year", F.explode(content_tokens("clean_text")).alias("word"))
            .groupBy("year", "word").agg(F.count(F.lit(1)).alias("count")))


def period_stats(counts: DataFrame, start: int = 2009, width: int = 4,
                 singleton: str = "value") -> DataFrame:
    """Mean and population deviation (2 places) of a word's yearly counts per period.

    Only years in which the word occurs count. With ``singleton="value"`` a
    word seen in one year takes its count as its deviation; ``"zero"`` gives 0.
    """
    ps = period_start("year", start, width)
    lone = F.max("count").cast("double") if singleton == "value" else F.lit(0.0)
    return (counts.withColumn("period_start", ps)
            .groupBy("period_start", "word")
            .agg(F.count(F.lit(1)).cast("int").alias("n_years"),
                 F.avg("count").alias("mean"),
                 F.when(F.count(F.lit(1)) == 1, lone)
                  .otherwise(F.round(F.stddev_pop("count"), 2)).alias("stddev"))
            .withColumn("period", period_label("period_start", width)))


def word_spikes(stats: DataFrame, counts: DataFrame, width: int = 4, skip_years: int = 1,
                k: float = 2.0) -> DataFrame:
    """Words whose count in the comparison year exceeds mean + k * stddev."""
    s = stats.withColumn("compare_year", (F.col("period_start") + F.lit(width + skip_years)).cast("int"))
    c = counts.select(F.col("year").alias("compare_year"), "word", "count")
    return (s.join(c, on=["compare_year", "word"], how="inner")
            .filter(F.col("count") > F.col("mean") + F.lit(k) * F.col("stddev"))
            .select("period", "compare_year", "word", "mean", "stddev", "count"))


def spike_sources(spikes: DataFrame, corpus: DataFrame, sents: DataFrame) -> DataFrame:
    """The files behind every spike: the word's occurrences, their share and the first sentence that holds it.

    Words and files are narrowed to those of the spikes before sentences are
    compared, and only the earliest sentence of a file travels.
    """
    files = (corpus.join(spikes.select(F.col("compare_year").alias("year")).distinct(), "year", "left_semi")
             .select("path", F.col("year").alias("compare_year"), F.explode(content_tokens("clean_text")).alias("word"))
             .groupBy("path", "compare_year", "word").agg(F.count(F.lit(1)).alias("n")))
    found = files.join(spikes.select("period", "word", "compare_year", "count"), ["compare_year", "word"])
    said = (sents.join(found.select("path").distinct(), "path", "left_semi")
            .select("path", "pos", "sentence", F.explode(F.array_distinct(F.split("sentence", " "))).alias("word"))
            .join(spikes.select("word").distinct(), "word", "left_semi")
            .groupBy("path", "word").agg(F.min_by("sentence", "pos").alias("quote")))
    return found.join(said, ["path", "word"], "left").select(
        "period", "word", "path", "compare_year", "n", (F.col("n") / F.col("count")).alias("share"), "quote")


def sentences(texts: DataFrame) -> DataFrame:
    """Cleaned sentences: (path, pos, sentence), pos counting every piece of the split."""
    pieces = texts.select("path", F.posexplode(
        F.split(clean_sentences(F.coalesce(F.col("content"), F.lit(""))), "\\.", -1)).alias("pos", "piece"))
    return (pieces.select("path", F.col("pos").cast("int").alias("pos"), F.trim("piece").alias("sentence"))
            .filter(F.col("sentence") != ""))


def sentence_bags(sents: DataFrame) -> DataFrame:
    """Per sentence: its distinct content words with counts, sorted, and token totals.

    ``z`` is the sorted array of (words, counts) structs, ``t`` the token
    count and ``q`` the sum of squared counts, so the sentence holds
    (t^2 - q) / 2 weighted pairs. Equal words lie side by side once a
    sentence's tokens are sorted, so they are counted in place, without a shuffle.
    """
    tokens = sents.select("path", "pos", F.array_sort(content_tokens("sentence")).alias("s")).filter(F.size("s") > 0)
    firsts = F.filter(F.sequence(F.lit(0), F.size("s") - 1),
                      lambda i: (i == 0) | (F.get("s", i) != F.get("s", i - 1)))
    runs = tokens.withColumn("at", firsts)
    z = F.transform("at", lambda i, k: F.struct(
        F.get("s", i).alias("words"),
        (F.coalesce(F.get("at", k + 1), F.size("s")) - i).cast("long").alias("counts")))
    return runs.select("path", "pos", z.alias("z"), F.size("s").cast("long").alias("t")).withColumn(
        "q", F.aggregate("z", F.lit(0).cast("long"), lambda total, w: total + w["counts"] * w["counts"]))


def token_marginals(bags: DataFrame) -> DataFrame:
    """Per word its count, plus the corpus token total and same-sentence pair total.

    A sentence with T tokens whose words occur n_w times holds
    (T^2 - sum n_w^2) / 2 weighted pairs, so the pair total needs no pairs.
    """
    totals = bags.agg(F.sum("t").alias("all_tokens"),
                      F.sum((F.col("t") * F.col("t") - F.col("q")) / 2).cast("long").alias("all_pairs")).first()
    all_tokens = int(totals["all_tokens"] or 0)
    all_pairs = int(totals["all_pairs"] or 0)
    words = bags.select(F.explode("z").alias("_wc"))
    return (words.groupBy(F.col("_wc.words").alias("word")).agg(F.sum("_wc.counts").cast("long").alias("word_count"))
            .withColumn("all_tokens", F.lit(all_tokens).cast("long"))
            .withColumn("all_pairs", F.lit(all_pairs).cast("long")))


def _pairs_within(df: DataFrame, z: str) -> DataFrame:
    """(left, right, w) for every i < j of a sorted (word, count) array, via two explodes."""
    first = df.select(z, F.posexplode(z).alias("_i", "_a"))
    rest = F.slice(F.col(z), F.col("_i") + 2, F.greatest(F.size(z) - F.col("_i") - 1, F.lit(0)))
    return first.select("_a", F.explode(rest).alias("_b")).select(
        F.col("_a.words").alias("left"), F.col("_b.words").alias("right"),
        (F.col("_a.counts") * F.col("_b.counts")).cast("long").alias("w"))


def _pairs_across(df: DataFrame, za: str, zb: str) -> DataFrame:
    """(left, right, w) for every element of ``za`` with every element of ``zb``."""
    return (df.select(zb, F.explode(za).alias("_a")).select("_a", F.explode(zb).alias("_b"))
            .select(F.col("_a.words").alias("left"), F.col("_b.words").alias("right"),
                    (F.col("_a.counts") * F.col("_b.counts")).cast("long").alias("w")))


def pair_counts(bags: DataFrame, min_count: int = 5, block_size: int = 256) -> DataFrame:
    """Weighted same-sentence pair counts (left < right), kept if > ``min_count``.

    A sentence of up to ``block_size`` distinct words emits its pairs in
    place with two chained explodes. A longer one is cut into blocks of its
    sorted words; each pair of blocks becomes a row, the rows are spread
    over tasks, and each emits at most ``block_size`` squared pairs. Words
    are sorted, so the first word of a pair is always the smaller one.
    """
    z = bags.select("path", "pos", "z")
    d = F.size("z")
    small = _pairs_within(z.filter(d <= block_size), "z")
    nb = F.ceil(F.size("z") / F.lit(block_size)).cast("int")
    blocks = (z.filter(d > block_size)
              .withColumn("_bi", F.explode(F.sequence(F.lit(0), nb - 1)))
              .withColumn("_bj", F.explode(F.sequence(F.col("_bi"), nb - 1)))
              .select("path", "pos", "_bi", "_bj",
                      F.slice("z", F.col("_bi") * block_size + 1, block_size).alias("za"),
                      F.slice("z", F.col("_bj") * block_size + 1, block_size).alias("zb"))
              .repartition("path", "pos", "_bi", "_bj"))
    large = _pairs_across(blocks, "za", "zb").filter(F.col("left") < F.col("right"))
    pairs = small.unionByName(large)
    return (pairs.groupBy("left", "right").agg(F.sum("w").alias("pair_count"))
            .filter(F.col("pair_count") > min_count))


def pair_lift(pairs: DataFrame, marginals: DataFrame, min_lift: float = 3.0,
              by: str = "lift") -> DataFrame:
    """Conditional probability and lift of each pair; keeps ``by`` > ``min_lift``.

    ``lift`` uses both words' frequencies; ``lift_left`` uses the left word's
    twice (a left-weighted form of the score).
    """
    m = marginals.select("word", "word_count", "all_tokens", "all_pairs")
    lm = m.select(F.col("word").alias("left"), F.col("word_count").alias("wc_left"), "all_tokens", "all_pairs")
    rm = m.select(F.col("word").alias("right"), F.col("word_count").alias("wc_right"))
    j = pairs.join(lm, on="left", how="inner").join(rm, on="right", how="inner")
    p_ab = F.try_divide(F.col("pair_count").cast("double"), F.col("all_pairs").cast("double"))
    p_a = F.try_divide(F.col("wc_left").cast("double"), F.col("all_tokens").cast("double"))
    p_b = F.try_divide(F.col("wc_right").cast("double"), F.col("all_tokens").cast("double"))
    out = j.select("left", "right", "pair_count", p_ab.alias("p_ab"),
                   F.try_divide(p_ab, p_a).alias("p_b_given_a"),
                   F.try_divide(p_ab, p_a * p_b).alias("lift"),
                   F.try_divide(p_ab, p_a * p_a).alias("lift_left"))
    return out.filter(F.col(by) > min_lift)


def top_pairs(pairs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest pair counts, ties by left then right; rank 1..n."""
    order = [F.col("pair_count").desc(), F.col("left").asc(), F.col("right").asc()]
    return top_n(pairs, order, n).select("rank", "left", "right", "pair_count")
