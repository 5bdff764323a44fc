"""Byte strings that repeat across documents, found by sorting suffixes.

Every 50-byte string is sent to the task that its least-hashed short string
(its anchor) chooses. Neighbouring strings mostly share their anchor and
travel as one segment. A task sorts the suffixes of its segments deep-shallow:
a multikey sort by the first bytes, then blind tries for the groups that
still share a long prefix. Equal strings end up side by side, and the smallest
document among them keeps its copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.textblocks import blocks, mix, prefix_hash, slice_hash, utf8

ANCHOR = 10
#: Windows around one anchor that are looked up together before any is sorted.
STEP = 10
#: Bytes compared by the multikey sort, eight at a time.
SHALLOW = 40
#: Text bytes whose strings one task sorts at a time.
BUCKET_BYTES = 2 << 20
#: Text read before its segments are sent off.
BLOCK = 8 << 20

SEGMENTS = "bucket int, docs binary, starts binary, windows binary, anchors binary, content binary"
COVERS = "doc long, start long, end long"


def packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(values.tobytes())


def unpacked(rows: list[dict], column: str, kind: type) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(unpack(r[column]) for r in rows), kind)


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them."""
    return np.ndarray(max(len(data) - 7, 0), dtype=">u8", buffer=data, strides=(1,))


def anchors(data: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` bytes the position of its anchor, packed below the anchor's hash."""
    eight = words_at(data).astype(np.uint64)
    spare = ANCHOR - 8
    hashed = mix(eight[:len(eight) - spare] * np.uint64(0x9E3779B97F4A7C15) + eight[spare:])
    low = np.uint64((1 << 28) - 1)
    best = (hashed & ~low) | np.arange(len(hashed), dtype=np.uint64)
    width, have = size - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[:len(best) - step], best[step:])
        have += step
    return best


def segments(column: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: bytes, text, start in the bytes, windows, anchor's place and hash."""
    data, offsets = utf8(column)
    count = np.maximum(np.diff(offsets) - size + 1, 0)
    if count.sum() == 0:
        return data, *(np.zeros(0, np.int64) for _ in range(4)), np.zeros(0, np.uint64)
    best = anchors(data, size)
    text = np.repeat(np.arange(len(count)), count)
    window = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + offsets[text]
    chosen = best[window]
    first = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])))
    place = (chosen[first] & np.uint64((1 << 28) - 1)).astype(np.int64) - window[first]
    return data, text[first], window[first], np.diff(np.append(first, len(window))), place, chosen[first] >> np.uint64(28)


def blind_trie(strings: list[bytes]) -> list[list[int]]:
    """Classes of equal strings in ascending order.

    Inner nodes hold only the position at which their strings first differ.
    A new string walks down blindly by its bytes there, is compared once with
    the leaf it meets, and branches off where they differ.
    """
    root: list = [len(strings[0]), strings[0], [0]]
    for i, new in enumerate(strings[1:], 1):
        node = root
        while isinstance(node[1], dict):
            node = node[1].get(new[node[0]]) or next(iter(node[1].values()))
        if node[1] == new:
            node[2].append(i)
            continue
        depth = next(k for k, (a, b) in enumerate(zip(node[1], new)) if a != b)
        other, node = node[1][depth], root
        while isinstance(node[1], dict) and node[0] < depth:
            node = node[1][new[node[0]]]
        leaf = [len(new), new, [i]]
        if isinstance(node[1], dict) and node[0] == depth:
            node[1][new[depth]] = leaf
        else:
            node[:] = [depth, {other: list(node), new[depth]: leaf}]
    classes, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node[1], dict):
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            classes.append(node[2])
    return classes


def equal_windows(data: np.ndarray, window: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that equal another one, and the number of their class, in suffix order."""
    eight = words_at(np.append(data, np.zeros(8, np.uint8)))
    shallow = min(SHALLOW, size) // 8 * 8
    chosen, group = np.arange(len(window)), np.zeros(len(window), dtype=np.int64)
    for depth in range(0, shallow, 8):
        key = eight[window[chosen] + depth].astype(np.uint64)
        order = np.argsort(key)
        if depth:
            # the key's rank fits below the group's number, so one more plain sort orders by both
            rank = np.empty(len(key), dtype=np.int64)
            rank[order] = np.cumsum(np.append(False, np.diff(key[order]) != 0)[:len(key)])
            order = np.argsort((group << 32) | rank)
        chosen, group, key = chosen[order], group[order], key[order]
        fresh = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))[:len(chosen)]
        group = np.cumsum(fresh) - 1
        several = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        chosen, group = chosen[several], group[several]
    if len(chosen) == 0:
        return chosen, group
    # most deep groups are true repeats: only members unlike their group's first need a trie
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    members = np.diff(np.append(first, len(group)))
    leader = np.repeat(chosen[first], members)
    same = np.ones(len(chosen), dtype=bool)
    for depth in [*range(shallow, size - 8, 8), size - 8]:
        same &= eight[window[chosen] + depth] == eight[window[leader] + depth]
    classes = group * len(group)
    if same.all():
        return chosen, classes
    leads = np.zeros(len(chosen), dtype=bool)
    leads[first] = ~np.logical_and.reduceat(same, first)
    open_ = np.flatnonzero(leads | ~same)
    rest = size - shallow
    tails = np.lib.stride_tricks.sliding_window_view(data, rest)[window[chosen[open_]] + shallow].tobytes()
    cuts = [*np.flatnonzero(leads[open_]).tolist(), len(open_)]
    ranks = [0] * len(open_)
    for a, b in zip(cuts, cuts[1:]):
        for rank, equal in enumerate(blind_trie([tails[i * rest:(i + 1) * rest] for i in range(a, b)])):
            for i in equal:
                ranks[a + i] = rank
    place = np.zeros(len(chosen), dtype=np.int64)
    place[open_] = ranks
    return chosen, classes + np.where(same, np.repeat(place[first], members), place)


def paired_windows(docs: np.ndarray, windows: np.ndarray, base: np.ndarray, anchor: np.ndarray, content: np.ndarray,
                   size: int) -> np.ndarray:
    """Which windows, segment by segment, may stand in two documents.

    Windows that begin within ``STEP`` bytes of each other around one anchor
    have a long string in common. Equal windows lie at the same distance from
    their anchors, so if no other document holds that string at that distance
    no window of the group has an equal, and none needs sorting.
    """
    if len(docs) == 0:
        return np.zeros(0, dtype=bool)
    segment = np.repeat(np.arange(len(docs), dtype=np.int32), windows)
    inner = np.arange(len(segment), dtype=np.int32) - np.repeat((np.cumsum(windows) - windows).astype(np.int32), windows)
    part = (anchor.astype(np.int32)[segment] - inner) // STEP
    first = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(segment) != 0))[:len(part)])
    owner, part = segment[first], part[first]
    at = base[owner] + anchor[owner] - part * STEP
    eight, length = words_at(content), size - STEP + 1
    common = part.astype(np.uint64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        common = mix(common * np.uint64(0x9E3779B97F4A7C15) + eight[at + depth])
    order = np.argsort(common)
    common, holder = common[order], docs[owner[order]]
    groups = np.flatnonzero(np.append(True, common[1:] != common[:-1])[:len(common)])
    members = np.diff(np.append(groups, len(common)))
    several = np.empty(len(common), dtype=bool)
    several[order] = np.repeat(np.minimum.reduceat(holder, groups) != np.maximum.reduceat(holder, groups), members)
    return np.repeat(several, np.diff(np.append(first, len(segment))))


def covered_runs(docs: np.ndarray, starts: np.ndarray, windows: np.ndarray, anchor: np.ndarray, content: np.ndarray,
                 size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, end) of byte runs whose strings a smaller document holds as well.

    ``anchor`` is the place of each segment's anchor in the segment.
    """
    lengths = windows + size - 1
    base = np.cumsum(lengths) - lengths
    paired = np.flatnonzero(paired_windows(docs, windows, base, anchor, content, size))
    segment = np.repeat(np.arange(len(docs), dtype=np.int32), windows)[paired]
    inner = paired - (np.cumsum(windows) - windows)[segment]
    chosen, classes = equal_windows(content, base[segment] + inner, size)
    _, which = np.unique(classes, return_inverse=True)
    least = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
    owner = docs[segment[chosen]]
    np.minimum.at(least, which, owner)
    later = np.sort(chosen[owner > least[which]])
    first = np.flatnonzero(np.append(True, (np.diff(inner[later]) != 1) | (np.diff(segment[later]) != 0))[:len(later)])
    last = np.append(first[1:], len(later)) - 1 if len(later) else first
    begin = starts[segment[later]] + inner[later]
    return docs[segment[later[first]]], begin[first], begin[last] + size


def repeated_runs(docs: DataFrame, size: int = 50) -> DataFrame:
    """(doc, start, end): byte runs of (doc, text) that also stand in a document with a smaller id.

    Runs may touch or overlap. Of equal segments within one block of text
    only those of the smallest document travel, so a passage that a third of
    all documents share weighs one segment per block in its task.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK):
            ids = block.column("doc").to_numpy()
            parts = []
            for small in blocks(iter([block]), "text"):
                own = small.column("doc").to_numpy()
                data, text, at, windows, place, anchor = segments(small.column("text"), size)
                if len(text) == 0:
                    continue
                _, offsets = utf8(small.column("text"))
                prefix = prefix_hash(data)
                parts.append((own[text], at - offsets[text], windows, anchor,
                              slice_hash(prefix, at, at + windows + size - 1), place, data, at))
            if not parts:
                continue
            doc, start, windows, anchor, same, place = (np.concatenate([p[k] for p in parts]) for k in range(6))
            shift = np.repeat(np.cumsum([0, *(len(p[6]) for p in parts[:-1])]), [len(p[0]) for p in parts])
            at = np.concatenate([p[7] for p in parts]) + shift
            data = np.concatenate([p[6] for p in parts])
            _, which = np.unique(same, return_inverse=True)
            least = np.full(which.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, which, doc)
            later = doc > least[which]
            bucket = np.where(later, ids[0] % buckets, (mix(anchor) % np.uint64(buckets)).astype(np.int64))
            order = np.lexsort((at, bucket, later))
            cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0) | np.append(True, np.diff(later[order]) != 0))
            rows = []
            for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                pick = order[a:b]
                content = places = b""
                if not later[pick[0]]:
                    lengths = windows[pick] + size - 1
                    spread = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                    content = packed(data[np.repeat(at[pick], lengths) + spread])
                    places = packed(place[pick].astype(np.uint8))
                rows.append((int(bucket[pick[0]]), packed(doc[pick].astype(np.int64)), packed(start[pick].astype(np.int32)),
                             packed(windows[pick].astype(np.uint8)), places, content))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[k] for r in rows], pa.binary()) for k in range(1, 6))],
                names=["bucket", "docs", "starts", "windows", "anchors", "content"])

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        runs = []
        for known in (True, False):
            own = [r for r in rows if (r["content"] == b"") == known]
            doc, start, windows = (unpacked(own, name, kind).astype(np.int64) for name, kind in (
                ("docs", np.int64), ("starts", np.int32), ("windows", np.uint8)))
            if known:
                runs.append((doc, start, start + windows + size - 1))
            elif own:
                runs.append(covered_runs(doc, start, windows, unpacked(own, "anchors", np.uint8).astype(np.int64),
                                         unpacked(own, "content", np.uint8), size))
        return pa.table({name: pa.array(np.concatenate([r[k] for r in runs]), pa.int64())
                         for k, name in enumerate(("doc", "start", "end"))})

    return docs.mapInArrow(send, SEGMENTS).groupBy("bucket").applyInArrow(settle, COVERS)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """One row per input row: (doc_id, n_bytes, n_removed, n_spans, kept).

    Removes each byte covered by a ``size``-byte string that also starts in a
    document with a smaller id, and returns the remaining bytes as ``kept``.
    Matches never cross documents; strings are judged on the input. Null text
    is empty text. A row without an id keeps its text and takes none from
    others. Ids should be unique: rows that repeat an id share their removed
    places. Other columns are ignored. ``size`` is at least 18.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    # 8 bytes per place instead of a row each: places of one document, so no longer than its text
    runs = repeated_runs(rows.filter("doc IS NOT NULL"), size).groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("runs"))

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for block in blocks(batches, "text"):
            small = [pack(t.encode()) for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc"), pa.array(small, pa.binary())], names=["doc", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for doc, small, found in zip(*(batch.column(c).to_pylist() for c in ("doc", "packed", "runs"))):
                raw, kept, at, removed, spans = unpack(small), [], 0, 0, 0
                for run in sorted((r["start"], r["end"]) for r in found or []):
                    end = min(run[1], len(raw))
                    if end <= at:
                        continue
                    if run[0] > at or spans == 0:
                        spans += 1
                        kept.append(raw[at:run[0]])
                    removed += end - max(at, run[0])
                    at = end
                out.append((doc, len(raw), removed, spans, b"".join([*kept, raw[at:]])))
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = rows.mapInArrow(shrink, "doc long, packed binary")
    return texts.join(runs, "doc", "left").select("doc", "packed", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document that repeat 50 bytes or more of an earlier one."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
