"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.mixing import mix_sources
from driftwood.llm.near_duplicates import near_duplicate_groups
from driftwood.llm.packing import pack
from driftwood.llm.pii import replace_private_data
from driftwood.llm.quality import judge_quality, train_line_model
from driftwood.llm.storage import stored
from driftwood.llm.tokens import default_tokenizer, token_pieces


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = train_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, model, whole_rows=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the first in the table.

    Rows are told apart by a stored number, so ids may repeat or be missing.
    """
    number = "_".join(["row", *docs.columns])  # longer than any column's name, so it is free
    numbered = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    copies = near_duplicate_groups(numbered, key=number).filter(~F.col("kept")).select(F.col("doc_id").alias(number))
    return numbered.join(copies, number, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return replace_private_data(docs, secret="corpus-release")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their source's target rate, shuffled."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in sequences of 2048 tokens."""
    return pack(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
