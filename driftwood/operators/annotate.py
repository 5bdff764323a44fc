"""Per-document annotation with lookup tables learned or given as DataFrames.

* Sentiment: mean lexicon polarity of a document's words, a word's polarity
  negated after 'not' or 'no'.
* Language: character-trigram naive Bayes with add-one smoothing, one
  profile per language learned from labelled sample sentences.

Lookups are joined as tables, so Spark broadcasts small ones and shuffles
large ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.runtime import bounded_collect, materialize

NEGATORS = ["not", "no"]
UNDETERMINED = "und"


def _words_with_prev(words: Column) -> Column:
    """Array of (word, previous word) structs; the first word's previous is null."""
    return F.transform(words, lambda w, i: F.struct(
        w.alias("w"), F.when(i > 0, F.get(words, i - 1)).alias("prev")))


def sentiment_scores(docs: DataFrame, words: str, lexicon: DataFrame, key: str) -> DataFrame:
    """Add ``score`` (mean signed polarity, 0 without matches) and ``sentiment``.

    sentiment is 1 for a positive score, 0 for zero and 2 for negative.
    ``key`` identifies a document.
    """
    pairs = docs.select(key, F.explode(_words_with_prev(F.col(words))).alias("_p"))
    hits = (pairs.join(lexicon.withColumnRenamed("word", "_w"), F.col("_p.w") == F.col("_w"))
            .select(key, (F.col("polarity").cast("double") *
                          F.when(F.col("_p.prev").isin(NEGATORS), -1.0).otherwise(1.0)).alias("_v"))
            .groupBy(key).agg(F.avg("_v").alias("score")))
    scored = docs.join(hits, on=key, how="left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    s = F.col("score")
    return scored.withColumn("sentiment", F.when(s > 0, 1).when(s < 0, 2).otherwise(0).cast("int"))


def trigrams(text: Column) -> Column:
    """All overlapping three-character substrings, with repeats."""
    n = F.length(text)
    return F.when(n >= 3, F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(text, i, 3))) \
        .otherwise(F.array().cast("array<string>"))


def language_profiles(samples: DataFrame, text: str = "text", lang: str = "lang") -> tuple[DataFrame, dict]:
    """Trigram log-counts per language and each language's log normaliser.

    Returns a table with one row per trigram and a column ln(c + 1) for each
    language (``_l0``, ``_l1``, ... in order of code, null if never seen), and
    {lang: ln(N_lang + V)}. The normalisers are one number per language, so
    they are collected.
    """
    grams = samples.select(F.col(lang).alias("lang"), F.explode(trigrams(F.lower(F.col(text)))).alias("trigram"))
    # read for the trigram total, the language totals and the profile; write it once
    counts = materialize(grams.groupBy("lang", "trigram").agg(F.count(F.lit(1)).alias("c")))
    stats = counts.agg(F.countDistinct("trigram").alias("v")).first()
    v = int(stats["v"] or 0)
    totals = bounded_collect(counts.groupBy("lang").agg(F.sum("c").alias("n")), 10000, "language list")
    norms = {r["lang"]: float(math.log(r["n"] + v)) for r in totals}
    seen = [F.max(F.when(F.col("lang") == lang, F.log(F.col("c") + F.lit(1.0)))).alias(f"_l{i}")
            for i, lang in enumerate(sorted(norms))]
    return counts.groupBy("trigram").agg(F.count(F.lit(1)).alias("_n"), *seen).drop("_n"), norms


def detect_language(docs: DataFrame, text: str, key: str, samples: DataFrame) -> DataFrame:
    """(key, lang): the language whose trigram profile scores the text highest.

    Score = sum over the text's trigrams of ln((c + 1) / (N + V)). Trigrams
    a language never saw add only the normaliser term, so the join keeps
    only seen trigrams and each language's score is its matched sum minus
    the trigram count times its normaliser. Exact ties go to the first code
    in alphabetical order; texts shorter than three characters are 'und'.
    """
    prof, norms = language_profiles(samples)
    langs = sorted(norms)
    low = F.lower(F.col(text))
    # explode_outer keeps texts without trigrams, so every text reaches the
    # aggregate and no join back to the documents is needed
    grams = docs.select(key, F.greatest(F.length(low) - 2, F.lit(0)).alias("_t"),
                        F.explode_outer(trigrams(low)).alias("trigram"))
    scored = (grams.join(prof, on="trigram", how="left")
              .groupBy(key).agg(F.max("_t").alias("_t"),
                                *[F.sum(f"_l{i}").alias(f"_s{i}") for i in range(len(langs))]))
    if not langs:
        return scored.select(key, F.lit(UNDETERMINED).alias("lang"))
    cands = [F.struct((F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) - F.col("_t") * F.lit(norms[l])).alias("s"),
                      F.lit(-i).alias("o"), F.lit(l).alias("lang")) for i, l in enumerate(langs)]
    best = (F.greatest(*cands) if len(cands) > 1 else cands[0])["lang"]
    return scored.select(key, F.when(F.col("_t") < 1, F.lit(UNDETERMINED)).otherwise(best).alias("lang"))
