"""Language of a text by prediction by partial matching.

For each language a tree of byte contexts up to a few bytes long holds how
often each byte followed. A text costs, per language, the bits that an ideal
coder with these frozen counts would need: the longest known context
predicts the next byte, or escapes to the next shorter one. The language
that codes the text shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.mixing import hashed_unit
from driftwood.llm.storage import stored
from driftwood.llm.textblocks import blocks, lower_ascii, utf8

UNKNOWN = "und"
ORDER = 3


def contexts(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, order: int) -> list[np.ndarray]:
    """The symbol at every position and at the 1 to ``order`` positions before it (0 before a text)."""
    symbols = codes[lower_ascii(data)]
    found = [symbols]
    starts = offsets[:-1]
    for k in range(1, order + 1):
        earlier = np.zeros_like(symbols)
        earlier[k:] = symbols[:-k]
        for shift in range(k):
            at = starts + shift
            earlier[at[at < offsets[1:]]] = 0
        found.append(earlier)
    return found


@dataclass
class LanguageModel:
    """Context trees of all languages, laid out as tables.

    ``codes`` numbers the bytes seen in training (others share a number),
    ``deeper`` leads from a context and the byte before it to the longer
    context, or stays where that was never seen, and ``bits`` is the code
    length of each symbol in each context, per language.
    """

    languages: list[str]
    codes: np.ndarray
    deeper: list[np.ndarray]
    bits: np.ndarray

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits per text and language."""
        data, offsets = utf8(column)
        out = np.zeros((len(column), len(self.languages)))
        if len(data) == 0:
            return out
        symbol, *before = contexts(data, offsets, self.codes, len(self.deeper))
        width = self.bits.shape[2]
        context = np.zeros(len(data), dtype=np.int32)
        for table, earlier in zip(self.deeper, before):
            context = table.ravel()[context * width + earlier]
        at = context * width + symbol
        filled = np.flatnonzero(np.diff(offsets))
        for k, bits in enumerate(self.bits):
            out[filled, k] = np.add.reduceat(bits.ravel()[at], offsets[:-1][filled], dtype=np.float64)
        return out


def fit_languages(texts: list[str], languages: list[str], order: int = ORDER) -> LanguageModel:
    """Count the contexts of every language and turn the counts into code lengths."""
    names = sorted(set(languages))
    column = pa.array(texts, pa.large_string())
    data, offsets = utf8(column)
    seen = np.unique(lower_ascii(data))
    codes = np.full(256, len(seen) + 1, dtype=np.int32)
    codes[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 2
    if not names:
        return LanguageModel([], codes, [], np.zeros((0, 1, width), np.float32))
    spoken = np.repeat(np.searchsorted(names, languages), np.diff(offsets))
    symbol, *before = contexts(data, offsets, codes, order)

    deeper, levels = [], [np.full((len(names), 1, width), 8.0)]
    context, shorter = np.zeros(len(data), dtype=np.int64), np.zeros(1, dtype=np.int64)
    for depth in range(order + 1):
        if depth:
            step, context = np.unique(context * width + before[depth - 1], return_inverse=True)
            known = sum(level.shape[1] for level in levels[1:])
            table = np.repeat(np.arange(known, dtype=np.int32)[:, None], width, axis=1)
            parents = known - levels[-1].shape[1] + step // width
            table[parents, step % width] = known + np.arange(len(step))
            deeper.append(table)
            shorter = step // width
        counts = np.bincount((spoken * (int(context.max(initial=0)) + 1) + context) * width + symbol,
                             minlength=len(names) * (int(context.max(initial=0)) + 1) * width)
        counts = counts.reshape(len(names), -1, width).astype(float)
        total, kinds = counts.sum(axis=2, keepdims=True), (counts > 0).sum(axis=2, keepdims=True)
        below = levels[-1][:, shorter]
        with np.errstate(divide="ignore", invalid="ignore"):
            bits = np.where(counts > 0, np.log2((total + kinds) / counts),
                            np.where(total > 0, np.log2((total + kinds) / kinds), 0.0) + below)
        levels.append(bits)
    return LanguageModel(names, codes, deeper, np.concatenate(levels[1:], axis=1).astype(np.float32))


def train_languages(docs: DataFrame, sample: int = 200, key: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> LanguageModel:
    """Fit on at most ``sample`` whole texts per language, drawn by key hash."""
    known = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang")).filter("key IS NOT NULL AND lang IS NOT NULL").distinct()
    order = Window.partitionBy("lang").orderBy(hashed_unit(3, F.col("key")), "key")
    drawn = stored(known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= sample), "language-sample")
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text IS NOT NULL")
            .join(drawn, "key").select("lang", "place", "text").distinct().collect())
    rows.sort()
    return fit_languages([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: (key, lang_pred, score).

    The score is the winner's share of probability if all learned languages
    were equally likely before. A text without a letter, a null text, and
    any text under a model without languages is ``und`` with score 0.
    Nothing but the text is looked at.
    """
    frozen = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = frozen.value
        for block in blocks(batches, "text"):
            column = block.column("text")
            letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, scores = [UNKNOWN] * len(column), np.zeros(len(column))
            if model.languages:
                bits = model.code_lengths(column)
                best = bits.argmin(axis=1)
                scores = np.where(letters, 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1), 0.0)
                names = [model.languages[b] if has else UNKNOWN for b, has in zip(best, letters)]
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["key", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return (rows.mapInArrow(predict, f"key {dict(rows.dtypes)['key']}, lang_pred string, score double")
            .withColumnRenamed("key", key))


def is_held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_languages(docs.filter(~is_held_out()))
    return predict_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
