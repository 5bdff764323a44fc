"""Document fingerprints by a randomised embedding of edit distance.

A pointer walks over the characters of a text. At each step a random bit,
shared by all texts and fixed by the step and the character, says whether it
moves on. After an insertion or deletion two walks soon meet again, so few
edits change few steps: edit distance becomes Hamming distance. The steps are
then folded into a fixed number of bits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.storage import stored
from driftwood.llm.textblocks import blocks, mix

BITS = 256
#: Tables of the first steps are kept; those of later steps, which only long texts reach, are made anew.
_KEPT = 32
_kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def draws(turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Moves and signs of ``BITS`` steps from ``turn * BITS`` on, by step and character; they never repeat."""
    if turn in _kept:
        return _kept[turn]
    random = mix(mix(np.arange(turn * BITS * 256 + 1, (turn + 1) * BITS * 256 + 1, dtype=np.uint64)) + np.uint64(987654321))
    random = random.reshape(BITS, 256)
    moves = (random >> np.uint64(63)).astype(np.int64)
    signs = (random >> np.uint64(62) & np.uint64(1)).astype(np.int32) * 2 - 1
    # character 0 stands for the end of a text: it holds the pointer and adds nothing
    moves[:, 0] = signs[:, 0] = 0
    if turn < _KEPT:
        _kept[turn] = moves, signs
    return moves, signs


#: Texts walked side by side.
BLOCK = 12 << 20

#: Fingerprints compared with each other at once, and the chance to miss a pair
#: that is just alike enough.
MEMBERS = 2048
MISSED = 0.001
#: Most unrelated fingerprints in a cell, which one task holds, and about how many share a bucket within it.
CELL, BUCKET = 1 << 20, 16
#: Fingerprints that fit in a processor's cache.
BLOCK_ROWS = 1 << 14


def character_codes(text: str) -> np.ndarray:
    """Characters folded to 1..255."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.maximum((points ^ (points >> 8) * 31) & 0xFF, 1).astype(np.uint8)


def fingerprints(texts: list[str]) -> np.ndarray:
    """``BITS`` packed bits per text; all texts advance together, one step at a time."""
    length = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-length, kind="stable")
    place = np.concatenate([[0], np.cumsum(length[order] + 1)])[:-1].astype(np.int64)
    codes = np.zeros(int(length.sum()) + len(texts), dtype=np.uint8)
    for i, at in zip(order, place):
        codes[at:at + length[i]] = character_codes(texts[i])
    end = place + length[order]
    pointer = place.copy()
    sums = np.zeros((BITS, len(texts)), dtype=np.int32)
    active, turn = int(np.count_nonzero(length)), 0
    while active:
        moving = pointer[:active]
        for total, move, sign in zip(sums, *draws(turn)):
            here = codes.take(moving).astype(np.intp)
            total[:active] += sign.take(here, mode="clip")
            moving += move.take(here, mode="clip")
        turn += 1
        open_texts = np.flatnonzero(pointer[:active] < end[:active])
        active = int(open_texts[-1]) + 1 if len(open_texts) else 0
    bits = np.zeros((len(texts), BITS), dtype=bool)
    bits[order] = (sums > 0).T
    return np.packbits(bits, axis=1)


def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How much of two texts agrees, from 0 to 1, judged by their fingerprints.

    The angle between two texts' step sums is pi times the share of unequal
    bits; its cosine is the share of common steps.
    """
    unequal = np.unpackbits(one ^ two, axis=1).mean(axis=1)
    return np.clip(np.cos(np.pi * unequal), 0.0, 1.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of the following text."""
    tail = len(text) // 4
    return text[:len(text) - tail] + following[:tail]


ROWS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, text string, place string, part int")


def _rows(ids: list, texts: list[str], prints: np.ndarray) -> pa.RecordBatch:
    """Rows of all texts but the last, which is only the last row's next document."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    changed_prints = fingerprints(changed)
    columns = {
        "doc_id": pa.array(ids[:-1], pa.int64()), "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        "fingerprint": pa.array([p.tobytes().hex() for p in prints[:-1]], pa.string()),
        "edited_fingerprint": pa.array([p.tobytes().hex() for p in changed_prints], pa.string()),
        "near_edited": pa.array(likeness(prints[:-1], changed_prints)), "near_next": pa.array(likeness(prints[:-1], prints[1:])),
        "text": pa.nulls(len(changed), pa.string()), "place": pa.nulls(len(changed), pa.string()),
        "part": pa.nulls(len(changed), pa.int32())}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _edge(doc_id: int, text: str, place: str, part: int) -> pa.RecordBatch:
    row = dict.fromkeys(["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                         "near_next", "text", "place", "part"])
    row |= {"doc_id": doc_id, "text": text, "place": place, "part": part}
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.string(), pa.string(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))


def fingerprint_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    The edited form ends with the beginning of the next document by id (after
    the last comes the first). Null text is empty text; empty texts have the
    fingerprint of all zeros and are alike. Rows that repeat an id follow
    each other in any order. Rows without an id come first.

    Documents are range-partitioned by id, so neighbours meet in one task.
    Only the first and last document of each task are matched afterwards.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, prints, part = [], [], None, None
        for block in blocks(batches, "text", BLOCK):
            new = [t or "" for t in block.column("text").to_pylist()]
            if part is None:
                part = block.column("part")[0].as_py()
                yield _edge(block.column("doc_id")[0].as_py(), new[0], "first", part)
            own = fingerprints(new)
            ids, texts = ids + block.column("doc_id").to_pylist(), texts + new
            prints = own if prints is None else np.concatenate([prints, own])
            yield _rows(ids, texts, prints)
            ids, texts, prints = ids[-1:], texts[-1:], prints[-1:]
        if part is not None:
            yield _edge(ids[0], texts[0], "last", part)

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    walked = stored(ordered.mapInArrow(walk, ROWS), "fingerprints")

    # one number per task: which task holds the next documents
    parts = sorted(r["part"] for r in walked.filter("place = 'first'").select("part").collect())
    after = F.create_map(*[F.lit(x) for pair in zip(parts, parts[1:] + parts[:1]) for x in pair]) if parts else F.create_map().cast("map<int,int>")
    last = walked.filter("place = 'last'").select("doc_id", "text", after[F.col("part")].alias("part"))
    first = walked.filter("place = 'first'").select("part", F.col("text").alias("following"))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair = [row["text"], row["following"]]
                yield _rows([row["doc_id"], None], pair, fingerprints(pair))

    return walked.filter("place IS NULL").union(last.join(first, "part").mapInArrow(join_up, ROWS)).drop("text", "place", "part")


def chance(sampled: int, unequal: int, bits: int = BITS) -> float:
    """The chance that ``sampled`` of ``bits`` bits miss all ``unequal`` ones."""
    left = np.arange(bits, bits - sampled, -1)
    return float(np.prod(np.maximum(left - unequal, 0) / left))


def band_bits(count: int, unequal: int) -> tuple[np.ndarray, int, int]:
    """For ``count`` fingerprints: the bits that each band samples, and the number and bits of the bands within a cell.

    A band deals the fingerprints to cells by a few bits. Within a cell more
    bands sample more of the other bits. There are enough of both that two
    fingerprints with ``unequal`` unequal bits miss each other in all of them
    with a chance of at most ``MISSED``.
    """
    if count <= MEMBERS:
        return np.zeros((1, 0), dtype=np.int64), 1, 0
    sampled = max(3, ((count - 1) // CELL).bit_length())
    inner = min(16, max(1, (count >> sampled) // BUCKET).bit_length())
    meet = chance(inner, unequal, BITS - sampled)
    tries = math.ceil(math.log(0.25) / math.log1p(-meet)) if 0 < meet < 1 else 1
    meet = chance(sampled, unequal) * (1 - (1 - meet) ** tries)
    bands = math.ceil(math.log(MISSED) / math.log1p(-meet)) if 0 < meet < 1 else 1
    rng = np.random.default_rng(7)
    return np.stack([rng.choice(BITS, sampled, replace=False) for _ in range(bands)]), tries, inner


def close_pairs(words: np.ndarray, one: np.ndarray | slice, two: np.ndarray | slice, unequal: int) -> np.ndarray:
    """Which of the paired columns of ``words``, four 64-bit words high, have at most ``unequal`` unequal bits."""
    total = np.bitwise_count(words[0, one] ^ words[0, two])
    for word in words[1:3]:
        total += np.bitwise_count(word[one] ^ word[two])
    # hardly an unrelated pair is left after three words, whose bits a byte can count
    near = np.flatnonzero(total <= unequal)
    one, two = (near + s.start if isinstance(s, slice) else s[near] for s in (one, two))
    return near[total[near].astype(int) + np.bitwise_count(words[3, one] ^ words[3, two]) <= unequal]


def first_alike(ids: np.ndarray, words: np.ndarray, samples: list[np.ndarray], unequal: int) -> np.ndarray:
    """For each of the ascending ``ids`` the smallest alike one that shares a bucket with it, or the id itself.

    Column k of ``words`` is the fingerprint of id k. Each of the ``samples``
    lists the bits that choose the bucket. Members like the smallest id of
    their bucket are settled by it, so large groups of copies cost one
    comparison each. The others are compared with all smaller ids.
    """
    found = ids.copy()

    def settle(later: np.ndarray, earlier: np.ndarray) -> None:
        np.minimum.at(found, later, ids[earlier])

    for sample in samples:
        bucket = np.zeros(len(ids), dtype=np.uint16)
        for k, bit in enumerate(sample.tolist()):
            bucket |= (words[bit >> 6] >> np.uint64(bit & 63) & np.uint64(1)).astype(np.uint16) << np.uint16(k)
        order = np.argsort(bucket, kind="stable")
        bucket, here = bucket[order], words.take(order, axis=1)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        sizes = np.diff(np.append(starts, len(ids)))
        first = np.repeat(starts, sizes)
        place = np.arange(len(ids)) - first
        rows = np.flatnonzero(place)
        near = rows[close_pairs(here, rows, first[rows], unequal)]
        settle(order[near], order[first[near]])
        # neighbours in order mostly share a bucket, and need no lookups
        reach = int(np.quantile(place, 0.9)) if len(sample) else 0
        reach = min(reach, 4 * BUCKET)
        for lo in range(0, len(ids), BLOCK_ROWS):
            for step in range(1, reach + 1):
                later = slice(lo + step, min(lo + BLOCK_ROWS + step, len(ids)))
                if later.start >= len(ids):
                    break
                close = lo + step + close_pairs(here, later, slice(lo, later.stop - step), unequal)
                close = close[place[close] >= step]
                settle(order[close], order[close - step])
        place[near] = 0
        rows = np.flatnonzero(place > reach + 1)
        other = first[rows] + 1
        while len(rows):
            close = close_pairs(here, rows, other, unequal)
            settle(order[rows[close]], order[other[close]])
            other += 1
            left = other < rows - reach
            left[close] = False
            rows, other = rows[left], other[left]
    return found


def alike(prints: DataFrame, key: str = "doc_id", fingerprint: str = "fingerprint", least: float = 0.75) -> DataFrame:
    """(key, copy_of): the smallest id of a document whose fingerprint is at least ``least`` alike.

    Bands of random bits bring similar fingerprints together; their number
    follows from ``least``, so that hardly a pair is missed. Few bits deal
    the fingerprints to cells that a task can hold, and the finer search
    happens there, so each fingerprint is sent to few places however many
    there are. A document that is like no earlier one names itself.
    """
    unequal = int(np.arccos(least) / np.pi * BITS + 1e-9)
    equal = stored(prints.filter(F.col(key).isNotNull()).groupBy(F.col(fingerprint).alias("print"))
                   .agg(F.min(F.col(key).cast("long")).alias("first")).select("first", "print"), "distinct-fingerprints")
    chosen, tries, inner = band_bits(equal.count(), unequal)
    bands, sampled = chosen.shape
    weights = 1 << np.arange(sampled, dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, MEMBERS):
                part = batch.slice(lo, MEMBERS)
                raw = np.frombuffer(bytes.fromhex("".join(part.column("print").to_pylist())), np.uint8).reshape(part.num_rows, -1)
                bits = np.unpackbits(raw, axis=1, bitorder="little")
                cells = bits[:, chosen] @ weights * bands + np.arange(bands)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BITS // 8), len(raw), [None, pa.py_buffer(raw)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), pa.array(np.repeat(part.column("first").to_numpy(), bands)),
                     packed.take(pa.array(np.repeat(np.arange(len(raw)), bands)))], names=["cell", "first", "bits"])

    def settle(cell: pa.Table) -> pa.Table:
        band = cell.column("cell")[0].as_py() % bands
        ids = cell.column("first").to_numpy()
        words = np.frombuffer(b"".join(cell.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
        order = np.argsort(ids)
        ids, words = ids[order], np.ascontiguousarray(words[order].T)
        rng, others = np.random.default_rng(band), np.setdiff1d(np.arange(BITS), chosen[band])
        found = first_alike(ids, words, [rng.choice(others, inner, replace=False) for _ in range(tries)], unequal)
        return pa.table({"first": ids[found < ids], "copy": found[found < ids]})

    found = (equal.mapInArrow(deal, "cell long, first long, bits binary").groupBy("cell").applyInArrow(settle, "first long, copy long")
             .groupBy("first").agg(F.min("copy").alias("copy_of")))
    copies = equal.join(found, "first", "left").select(F.col("print").alias(fingerprint), F.coalesce("copy_of", "first").alias("copy_of"))
    return prints.select(key, fingerprint).join(copies, fingerprint, "left").select(
        key, F.coalesce("copy_of", key).alias("copy_of"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited form and with the next document."""
    prints = stored(fingerprint_neighbours(spark.read.parquet(f"{sf_dir}/documents.parquet")), "document-fingerprints")
    copies = alike(prints).groupBy("doc_id").agg(F.min("copy_of").alias("copy_of"))
    return prints.join(copies, "doc_id", "left")
