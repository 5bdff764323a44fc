"""Document quality from a labelled sequence of lines.

A linear-chain conditional random field marks each line as content or
boilerplate; Viterbi decoding finds the best sequence of marks. A document
stays if enough of its characters are content and it passes two plain rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.mixing import hashed_unit
from driftwood.llm.storage import stored
from driftwood.llm.textblocks import (blocks, prefix_hash, mix, slice_hash, utf8, window_hashes, word_spans)

FEATURES = ["any line", "no word", "under 4 words", "a symbol per 10 words", "a symbol per 2 words",
            "mostly capitals", "repeated elsewhere", "half of it repeated phrases", "exclamation in every other word",
            "many digits", "ends a sentence", "long words"]

#: Log odds by which a document's mark speaks for the same mark of its lines.
DOCUMENT_BIAS = 1.0

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _members(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in chars]] = True
    return table


_SYMBOL = _members("#*$%&|<>")
_CAPITAL = _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = _members("abcdefghijklmnopqrstuvwxyz")
_DIGIT = _members("0123456789")
_BANG = _members("!")


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each range."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


def measure(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Metrics per text, and per line: its text, its features and its length in characters."""
    data, offsets = utf8(column)
    n = len(column)
    starts, ends, word_at = word_spans(data, offsets)
    prefix = prefix_hash(data)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    character = (data & 0xC0) != 0x80

    # words in runs of three that the same text holds more than once
    word_text = np.repeat(np.arange(n), np.diff(word_at))
    runs = window_hashes(slice_hash(prefix, starts, ends), 3)
    own = np.flatnonzero(word_text[:len(runs)] == word_text[2:]) if len(runs) else np.zeros(0, np.int64)
    _, which, count = np.unique(mix(runs[own] + word_text[own].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = own[count[which] > 1] if len(own) else own
    repeated = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        repeated[twice + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.concatenate([offsets[:-1], breaks + 1])
    line_text = np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((line_starts, line_text))
    line_starts, line_text = line_starts[order], line_text[order]
    last = np.append(line_text[1:] != line_text[:-1], True)
    line_ends = np.where(last, offsets[line_text + 1], np.append(line_starts[1:], 0) - 1)
    first_word, end_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    words = np.maximum(end_word - first_word, 0)
    end_word = first_word + words

    same = mix(slice_hash(prefix, line_starts, line_ends) + line_text.astype(np.uint64))
    _, first, which, count = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(same), dtype=bool)
    later[first] = False

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_text, weights=values, minlength=n).astype(np.int64)

    chars = _sums(character & inside, line_starts, line_ends)
    symbols = _sums(_SYMBOL[data], line_starts, line_ends)
    capitals, small = (_sums(t[data], line_starts, line_ends) for t in (_CAPITAL, _SMALL))
    ending = data[np.maximum(ends[np.maximum(end_word - 1, 0)] - 1, 0)] if len(ends) else np.zeros(len(words), np.uint8)
    metrics = {"n_words": np.diff(word_at), "word_chars": per_text(chars), "n_symbols": per_text(symbols),
               "n_dup_lines": per_text(later & (words > 0)), "n_repeat_words": per_text(_sums(repeated, first_word, end_word))}
    features = np.stack([
        np.ones(len(words), dtype=bool), words == 0, words < 4, symbols * 10 > words, symbols * 2 > words,
        capitals > small, (count[which] > 1) & (words > 0), _sums(repeated, first_word, end_word) * 2 > words,
        _sums(_BANG[data], line_starts, line_ends) * 2 > words, _sums(_DIGIT[data], line_starts, line_ends) * 5 > chars,
        np.isin(ending, [0x2E, 0x21, 0x3F]) & (words > 0), chars > 12 * words], axis=1)
    return metrics, line_text, features, chars


@dataclass
class LineModel:
    """Weights of a two-state chain: 0 is boilerplate, 1 is content."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, features: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The most probable marks of all lines; ``text`` numbers their texts in ascending order.

        All texts of a block advance together, one line at a time.
        """
        score = features @ self.weights
        first, length = np.unique(text, return_index=True, return_counts=True)[1:]
        best = np.zeros((len(text), 2))
        back = np.zeros((len(text), 2), dtype=np.int8)
        best[:, 1] = score
        by_length = np.argsort(-length, kind="stable")
        first, length = first[by_length], length[by_length]
        for t in range(1, int(length[0]) if len(length) else 0):
            at = first[:np.searchsorted(-length, -t)] + t
            ways = best[at - 1][:, :, None] + self.steps
            back[at] = ways.argmax(axis=1)
            best[at] += ways.max(axis=1)
        marks = np.zeros(len(text), dtype=np.int8)
        marks[first + length - 1] = best[first + length - 1].argmax(axis=1)
        for t in range(int(length[0]) - 1 if len(length) else 0, 0, -1):
            at = first[:np.searchsorted(-length, -t)] + t
            marks[at - 1] = back[at, marks[at]]
        return marks


def fit_line_model(features: list[np.ndarray], marks: list[int], rounds: int = 200) -> LineModel:
    """A model of marked documents whose lines carry no marks of their own.

    Lines are judged one by one first. A line then takes its document's mark,
    unless its own look speaks clearly against it. The chain is fitted on
    these marks, over documents set one after another in pairs, so that it
    also sees content and boilerplate in one text. Without any text the model
    calls every line content.
    """
    kept = [i for i, f in enumerate(features) if len(f)]
    if not kept:
        return LineModel(np.eye(len(FEATURES))[0], np.zeros((2, 2)))
    features, marks = [features[i] for i in kept], np.array([marks[i] for i in kept])
    lines = np.concatenate(features)
    own = np.repeat(marks, [len(f) for f in features])
    alone = fit_chain(list(lines[:, None, :]), list(own[:, None]), rounds)
    hidden = (lines @ alone.weights + np.where(own == 1, DOCUMENT_BIAS, -DOCUMENT_BIAS) > 0).astype(int)
    hidden = np.split(hidden, np.cumsum([len(f) for f in features])[:-1])
    order = np.random.default_rng(5).permutation(len(features))
    pairs = [order[k:k + 2] for k in range(0, len(order), 2)]
    return fit_chain([np.concatenate([features[i] for i in p]) for p in pairs],
                     [np.concatenate([hidden[i] for i in p]) for p in pairs], rounds)


def fit_chain(features: list[np.ndarray], marks: list[np.ndarray], rounds: int, rate: float = 0.1) -> LineModel:
    """Maximise the conditional likelihood of sequences of marked lines by gradient steps."""
    weights, steps = np.zeros(len(FEATURES)), np.zeros((2, 2))
    order = sorted(range(len(features)), key=lambda i: -len(features[i]))
    lengths = np.array([len(features[i]) for i in order])
    rows = np.concatenate([features[i] for i in order]).astype(float)
    truth = np.concatenate([marks[i] for i in order])
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    level = [first[:np.searchsorted(-lengths, -t)] + t for t in range(lengths[0])]
    later = np.concatenate([np.zeros(0, int), *level[1:]])
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (truth[later - 1], truth[later]), 1)
    moments = [np.zeros(len(FEATURES)), np.zeros((2, 2))], [np.zeros(len(FEATURES)), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        score = np.stack([np.zeros(len(rows)), rows @ weights], axis=1)
        forward, backward = score.copy(), np.zeros_like(score)
        for at in level[1:]:
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + steps, axis=1)
        expected = np.zeros((2, 2))
        final = np.logaddexp.reduce(forward[first + lengths - 1], axis=1)
        whole = np.repeat(final, lengths)
        for at in reversed(level[1:]):
            onward = steps + (score[at] + backward[at])[:, None, :]
            backward[at - 1] = np.logaddexp.reduce(onward, axis=2)
            expected += np.exp(forward[at - 1][:, :, None] + onward - whole[at][:, None, None]).sum(axis=0)
        content = np.exp(forward[:, 1] + backward[:, 1] - whole)
        gradients = (rows.T @ (truth - content) / len(lengths) - 1e-3 * weights,
                     (pairs - expected) / len(lengths) - 1e-3 * steps)
        for k, (values, g) in enumerate(zip((weights, steps), gradients)):
            moments[0][k][...] = 0.9 * moments[0][k] + 0.1 * g
            moments[1][k][...] = 0.99 * moments[1][k] + 0.01 * g * g
            values += rate * (moments[0][k] / (1 - 0.9**step)) / (np.sqrt(moments[1][k] / (1 - 0.99**step)) + 1e-8)
    return LineModel(weights, steps)


def train_line_model(docs: DataFrame, labels: DataFrame, sample: int = 2000, key: str = "doc_id",
                     text: str = "text", label: str = "quality") -> LineModel:
    """Fit the line model on at most ``sample`` labelled documents (1 good, 0 bad), drawn by key hash."""
    drawn = (labels.select(F.col(key).alias("doc_id"), F.col(label).cast("int").alias("mark"))
             .dropna().distinct().orderBy(hashed_unit(5, F.col("doc_id")), "doc_id", "mark").limit(sample))
    chosen = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).join(stored(drawn, "labelled"), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            _, line_text, found, _ = measure(block.column("text"))
            edges = np.searchsorted(line_text, np.arange(block.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("mark"),
                 pa.array([np.packbits(found[a:b], axis=1).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                names=["doc_id", "mark", "lines"])

    rows = sorted(chosen.select("doc_id", "mark", "text").mapInArrow(
        features, f"doc_id {dict(chosen.dtypes)['doc_id']}, mark int, lines binary").limit(sample).collect())
    width = -(-len(FEATURES) // 8)
    lines = [np.unpackbits(np.frombuffer(r["lines"], np.uint8).reshape(-1, width), axis=1)[:, :len(FEATURES)] for r in rows]
    return fit_line_model(lines, [r["mark"] for r in rows])


def judge_quality(docs: DataFrame, model: LineModel, key: str = "doc_id", text: str = "text",
                  least_content: float = 0.5, whole_rows: bool = False) -> DataFrame:
    """One row per input row: key, metrics, base_failed, content_share, boilerplate lines, kept.

    A text fails the plain rules with under 50 words, or if over half of its
    words stand in three-word runs that it repeats. Otherwise it is kept if
    at least ``least_content`` of its word characters are in content lines.
    ``boilerplate_lines`` numbers the other lines from 0. Null text is empty
    text, which fails. Repeated rows are each judged; other columns are
    ignored. With ``whole_rows`` the kept rows of ``docs`` come back instead,
    unchanged and in one pass.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = text if whole_rows else "text"
        for block in blocks(batches, name):
            metrics, line_text, features, chars = measure(block.column(name))
            content = model.decode(features, line_text).astype(bool)
            total = np.bincount(line_text, weights=chars, minlength=block.num_rows)
            share = np.bincount(line_text, weights=chars * content, minlength=block.num_rows) / np.maximum(total, 1)
            failed = (metrics["n_words"] < 50) | (100 * metrics["n_repeat_words"] > 50 * metrics["n_words"])
            edges = np.searchsorted(line_text, np.arange(block.num_rows + 1))
            if whole_rows:
                yield block.filter(pa.array(~failed & (share >= least_content)))
                continue
            junk = [np.flatnonzero(~content[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *(pa.array(v, pa.int64()) for v in metrics.values()), pa.array(failed),
                 pa.array(share), pa.array(junk, pa.list_(pa.int32())), pa.array(~failed & (share >= least_content))],
                names=["doc_id", *metrics, "base_failed", "content_share", "boilerplate_lines", "kept"])

    if whole_rows:
        return docs.mapInArrow(judge, docs.schema)
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    schema = (f"doc_id {dict(rows.dtypes)['doc_id']}, {METRICS}, base_failed boolean, content_share double, "
              "boilerplate_lines array<int>, kept boolean")
    return rows.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality metrics of every document and whether it stays in the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, model).drop("boilerplate_lines")
