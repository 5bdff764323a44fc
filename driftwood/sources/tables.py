"""Explicit schemas for the raw inputs and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so types never
depend on inference and a drifted file fails loudly at scan time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POSTING_COLUMNS = [
    "job_id", "title", "location", "department", "salary_range", "company_profile",
    "description", "requirements", "benefits", "telecommuting", "has_company_logo",
    "has_questions", "employment_type", "required_experience", "required_education",
    "industry", "function", "fraudulent",
]

SCHEMAS: dict[str, T.StructType] = {
    "speech_texts": _schema(("path", _S), ("content", _S), ("modified_at", _TS)),
    "speech_pages": _schema(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S)),
    "postings": _schema(*[(c, _L if c == "job_id" else _S) for c in POSTING_COLUMNS]),
    "tweets": _schema(
        ("tweet_id", _S), ("tweet", _S), ("created_at", _TS), ("likes", _L),
        ("retweet_count", _L), ("source", _S), ("user_id", _L), ("user_name", _S),
        ("user_location", _S), ("country", _S), ("collected_at", _TS)),
    "sentiment_lexicon": _schema(("word", _S), ("polarity", _I)),
    "language_samples": _schema(("sample_id", _L), ("lang", _S), ("text", _S)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D), ("rated_at", _TS)),
    "order_book": _schema(
        ("stock_id", _L), ("time_id", _L), ("seconds_in_bucket", _I),
        ("bid_price1", _D), ("ask_price1", _D), ("bid_price2", _D), ("ask_price2", _D),
        ("bid_size1", _L), ("ask_size1", _L), ("bid_size2", _L), ("ask_size2", _L)),
    "trades": _schema(
        ("stock_id", _L), ("time_id", _L), ("seconds_in_bucket", _I), ("price", _D),
        ("size", _L), ("order_count", _L)),
    "vol_targets": _schema(("stock_id", _L), ("time_id", _L), ("target", _D)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
