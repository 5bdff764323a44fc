"""Term statistics over tokenized documents: TF-IDF and vocabulary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.operators.ranking import dense_index
from driftwood.runtime import materialize


def term_frequencies(docs: DataFrame, key: str, tokens: str) -> DataFrame:
    """(key, term, tf) for every term present in a document."""
    return (docs.select(key, F.explode(tokens).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def tf_idf(docs: DataFrame, key: str, tokens: str) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) per (document, term); N counts every document.

    The (key, tokens) table is checkpointed once, so counting N and building
    the term tables do not each rerun the upstream annotation. The document
    frequencies are written before the join: Spark then knows their size and
    can split a term that most documents hold.
    """
    docs = materialize(docs.select(key, tokens))
    n_docs = docs.count()
    tf = term_frequencies(docs, key, tokens)
    df_ = materialize(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + F.lit(1.0)))
    return tf.join(df_, on="term", how="inner").select(key, "term", "tf", "df", (F.col("tf") * idf).alias("tfidf"))


def vocabulary(docs: DataFrame, key: str, tokens: str) -> DataFrame:
    """Per term: total count, document count and 0-based index by count desc, term asc."""
    tf = term_frequencies(docs, key, tokens)
    stats = tf.groupBy("term").agg(F.sum("tf").alias("term_count"), F.count(F.lit(1)).alias("doc_count"))
    indexed = dense_index(stats, [F.col("term_count").desc(), F.col("term").asc()], out="vocab_index")
    return indexed.select("term", "term_count", "doc_count", F.col("vocab_index").cast("int").alias("vocab_index"))
