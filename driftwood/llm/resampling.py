"""Importance resampling of documents towards a target distribution.

Runs of one to three words are hashed into a fixed number of buckets. The
log ratio of a bucket's share in the target texts to its share in the corpus
is its gain; a document's weight is the sum of the gains of its runs, looked
up in one array. Adding Gumbel noise to the weights and keeping the highest
sums draws documents without replacement in proportion to their importance.

The drawn documents get exact ranks by parallel sorting with regular
sampling: every run of rows is sorted where it lies and gives evenly spaced
samples, the samples give splitters, rows move to their segment between two
splitters, and the sizes of the earlier segments complete the ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import stored
from driftwood.llm.textblocks import blocks, utf8, word_spans

BUCKETS = 10_000
LONGEST_RUN = 3

#: Letters a-z, digits and everything beyond ASCII form words; A-Z count as a-z.
_WORD_BYTES = np.full(256, 0x20, dtype=np.uint8)
_WORD_BYTES[0x80:] = np.arange(0x80, 0x100)
_WORD_BYTES[0x30:0x3A] = np.arange(0x30, 0x3A)
_WORD_BYTES[0x61:0x7B] = _WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)

#: Words up to this many bytes are hashed side by side, longer ones singly.
SHORT = 63


def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """The table of CRC-32, and what n further bytes do to each byte of a checksum, for n up to SHORT + 1."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (step >> 1)
    moved = np.empty((SHORT + 2, 4, 256), dtype=np.uint32)
    moved[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(SHORT + 1):
        moved[n + 1] = step[moved[n] & 255] ^ (moved[n] >> 8)
    return step, moved


_STEP, _MOVED = _checksum_tables()


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every word, the words' bytes taken column by column."""
    lengths = ends - starts
    longest_first = np.argsort(-np.minimum(lengths, SHORT + 1), kind="stable")
    at, size = starts[longest_first], lengths[longest_first]
    singly = int(np.searchsorted(-size.clip(max=SHORT + 1), -SHORT))
    state = np.full(len(at), 0xFFFFFFFF, dtype=np.uint32)
    for column in range(int(size[singly]) if singly < len(size) else 0):
        live = slice(singly, int(np.searchsorted(-size[singly:], -column)) + singly)
        state[live] = _STEP[(state[live] ^ data[at[live] + column]) & 255] ^ (state[live] >> 8)
    state = ~state
    for k in range(singly):
        state[k] = zlib.crc32(data[at[k]:at[k] + size[k]])
    out = np.empty_like(state)
    out[longest_first] = state
    return out


def appended(front: np.ndarray, back: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of two joined strings from their own and the length of the second."""
    return (_MOVED[lengths, 0, front & 255] ^ _MOVED[lengths, 1, (front >> 8) & 255]
            ^ _MOVED[lengths, 2, (front >> 16) & 255] ^ _MOVED[lengths, 3, front >> 24] ^ back)


def run_buckets(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text, and for runs of 1, 2 and 3 words their buckets with the n + 1 offsets of each text's runs."""
    raw, offsets = utf8(texts)
    data = _WORD_BYTES[raw]
    starts, ends, of_text = word_spans(data, offsets)
    n_words = np.diff(of_text)
    single = word_checksums(data, starts, ends)
    lengths = np.minimum(ends - starts, SHORT) + 1
    long_words = np.flatnonzero(ends - starts > SHORT)
    spaced = appended(np.full(len(single), zlib.crc32(b" "), dtype=np.uint32), single, lengths - 1)
    after = np.repeat(of_text[1:], n_words)
    out, sums = [], single
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:
            sums = appended(sums[:-1], spaced[size - 1:], lengths[size - 1:]) if len(sums) > 1 else sums[:0]
            for first in np.unique((long_words[:, None] - np.arange(size)).ravel()):
                if 0 <= first < len(sums) and first + size <= after[first]:
                    words = (data[starts[k]:ends[k]].tobytes() for k in range(first, first + size))
                    sums[first] = zlib.crc32(b" ".join(words))
        whole = np.arange(len(sums)) + size <= after[:len(sums)]
        per_text = np.maximum(n_words - size + 1, 0)
        out.append((sums[whole] % BUCKETS, np.concatenate([[0], np.cumsum(per_text)])))
    return n_words, out


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket; each task sends one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for block in blocks(batches, "text"):
            for buckets, _ in run_buckets(block.column("text"))[1]:
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    sums = (texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of smoothed shares in thousandths, rounded down."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def importance_scores(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text",
                      seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row; null text has no words.

    The noise in the score depends on the seed and the id alone.
    """
    def noise(doc: int | None) -> int:
        digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
        return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            n_words, runs = run_buckets(block.column("text"))
            weight, features = np.zeros(block.num_rows, np.int64), np.zeros(block.num_rows, np.int64)
            for buckets, offsets in runs:
                summed = np.concatenate([[0], np.cumsum(gains[buckets])])
                weight += summed[offsets[1:]] - summed[offsets[:-1]]
                features += np.diff(offsets)
            ids = block.column("doc_id")
            scores = weight + np.array([noise(doc) for doc in ids.to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (n_words, features, weight, scores))],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


#: Rows that a segment should hold, the most segments, and samples from each run of rows.
SEGMENT_ROWS, MOST_SEGMENTS, RUN_SAMPLES = 50_000, 4096, 64
LAST_ID = np.iinfo(np.int64).max


def _sort_keys(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ascending sort keys for falling score and rising id; a missing id comes last."""
    return -batch.column("score").to_numpy(), batch.column("doc_id").fill_null(LAST_ID).to_numpy()


def splitters(rows: DataFrame, n_rows: int, segment_rows: int) -> np.ndarray:
    """Rows of (-score, id) that cut ``rows`` into segments of similar size.

    The samples, 64 a task at most, stand for equal shares of their run, so
    runs of different lengths count by their rows.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_sort_keys(b) for b in batches if b.num_rows]
        if parts:
            low, ids = (np.concatenate(p) for p in zip(*parts))
            order = np.lexsort((ids, low))
            edges = np.unique(np.linspace(0, len(order), min(RUN_SAMPLES, len(order)) + 1).astype(np.int64))
            last = order[edges[1:] - 1]
            yield pa.RecordBatch.from_arrays([pa.array(low[last]), pa.array(ids[last]), pa.array(np.diff(edges))],
                                             names=["low", "id", "n"])

    segments = min(max(-(-n_rows // segment_rows), 1), MOST_SEGMENTS)
    samples = rows.select("score", "doc_id").mapInArrow(sample, "low long, id long, n long")
    running = F.sum("n").over(Window.orderBy("low", "id").rowsBetween(Window.unboundedPreceding, 0))
    segment = F.floor((running - 1) * segments / n_rows)
    cuts = (samples.select("low", "id", segment.alias("segment")).groupBy("segment")
            .agg(F.max(F.struct("low", "id")).alias("cut")).orderBy("segment").select("cut.*"))
    return np.array([tuple(r) for r in cuts.collect()], dtype=np.int64).reshape(-1, 2)[:-1]


def segment_of(low: np.ndarray, ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many cuts lie before each (low, id), by bisection over both columns at once."""
    left, right = np.zeros(len(low), np.int64), np.full(len(low), len(cuts), np.int64)
    while len(cuts) and (left < right).any():
        middle = np.minimum((left + right) // 2, len(cuts) - 1)
        beyond = (cuts[middle, 0] < low) | ((cuts[middle, 0] == low) & (cuts[middle, 1] < ids))
        open_ = left < right
        left, right = np.where(open_ & beyond, middle + 1, left), np.where(open_ & ~beyond, middle, right)
    return left


def with_ranks(scored: DataFrame, least_words: int, percent: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``scored`` with the rank of the drawn rows: the highest scores, ties to the smaller id.

    ``percent`` of the rows with ``least_words`` words are drawn, rounded
    down. Only segments that hold a drawn row are sorted.
    """
    fit = scored.filter(F.col("n_words") >= least_words)
    n_fit = fit.count()
    most = percent * n_fit // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not most:
        return scored.select("*", unranked)
    cuts = splitters(fit, n_fit, segment_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment_of(*_sort_keys(batch), cuts))],
                                             names=[*batch.schema.names, "segment"])

    kinds = ", ".join(f"{name} long" for name in [*scored.columns, "segment"])
    placed = fit.mapInArrow(place, kinds)
    sizes = dict(placed.groupBy("segment").count().collect())
    before, offsets = 0, []
    for segment in range(len(cuts) + 1):
        offsets.append(before)
        before += sizes.get(segment, 0)
    reached = sum(offset < most for offset in offsets)
    within = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    rank = F.element_at(F.lit(offsets[:reached]), F.col("segment").cast("int") + 1) + within
    near = placed.filter(F.col("segment") < reached).withColumn("rank", rank.cast("long")).withColumn(
        "rank", F.when(F.col("rank") <= most, F.col("rank"))).drop("segment")
    far = placed.filter(F.col("segment") >= reached).drop("segment").select("*", unranked)
    short = scored.filter(F.col("n_words") < least_words).select("*", unranked)
    return near.unionByName(far).unionByName(short)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 5, least_words: int = 20, seed: int = 42, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of them.

    Returns (doc_id, n_features, weight, score, rank) for every row of
    ``docs``; rank is null unless drawn. Other columns are ignored. Null and
    empty texts have weight 0. Repeated rows stay and are ranked one after the
    other. Documents of fewer than ``least_words`` words are never drawn. An
    empty target favours rare runs of words; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    scored = stored(importance_scores(docs, gains, key, text, seed), "importance-scores")
    return with_ranks(scored, least_words, percent, segment_rows).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents weighed by their likeness to the benchmark texts, and the five percent drawn."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
