"""Groups of near-duplicate documents by fast similarity sketching.

A document's distinct word shingles are thrown into the bins of a sketch over
several rounds of hashing. The last rounds aim at one bin each, so no bin
stays empty, even for tiny sets. Equal coordinates are as likely as the
sets are similar. Bands of coordinates put similar documents into common
buckets, and every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.components import connected_components
from driftwood.llm.storage import stored
from driftwood.llm.textblocks import (blocks, lower_ascii, mix, utf8, window_hashes, word_hashes, word_spans)

BINS = 128
#: Bands of four coordinates: two sets of similarity 0.75 miss each other in
#: all 32 bands about once in 200,000 pairs.
BAND = 4

_BIN_BITS = np.uint64(57)
_ROUNDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))


def sketch(items: np.ndarray) -> np.ndarray:
    """``BINS`` coordinates of a non-empty set of 64-bit hashes.

    In round i < BINS every item picks a bin and a value in [i, i + 1); in
    round BINS + b all items go to bin b. A bin keeps its least value, so
    later rounds matter only for bins that are still empty.
    """
    out = np.zeros(BINS, dtype=np.uint64)
    empty = np.ones(BINS, dtype=bool)
    at_once = max(1, 5 * BINS // len(items))
    for start in range(0, BINS, at_once):
        rounds = np.arange(start, min(start + at_once, BINS), dtype=np.uint64)
        thrown = mix(items[None, :] ^ _ROUNDS[rounds.astype(int), None])
        bins = thrown >> _BIN_BITS
        values = (bins << _BIN_BITS) | (rounds[:, None] << np.uint64(49)) | ((thrown << np.uint64(7)) >> np.uint64(15))
        values = np.sort(values, axis=None)
        bins = values >> _BIN_BITS
        first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
        fresh = first[empty[bins[first].astype(int)]]
        out[bins[fresh].astype(int)] = values[fresh]
        empty[bins[fresh].astype(int)] = False
        if not empty.any():
            return out
    for b in np.flatnonzero(empty):
        out[b] = mix(items ^ _ROUNDS[BINS + b]).min()
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    keys = np.arange(BINS // BAND, dtype=np.uint64)
    for k in range(BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + coordinates[k::BAND])
    return keys.view(np.int64)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` lower-cased words.

    A text with fewer words has one shingle, all of them; without words it
    has none.
    """
    data, offsets = utf8(column)
    data = lower_ascii(data)
    starts, ends, word_at = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    runs = window_hashes(words, size)
    for a, b in zip(word_at, word_at[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            yield window_hashes(np.append(words[a:b], np.uint64(b - a)), int(b - a) + 1)
        else:
            yield np.zeros(0, dtype=np.uint64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc, n_shingles, set_a, set_b, bands): size, 128-bit identity and band keys of each set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            counts, ones, twos, bands = [], [], [], []
            for items in shingle_sets(block.column("text"), size):
                counts.append(len(items))
                ones.append(items.sum(dtype=np.uint64).view(np.int64))
                twos.append(mix(items ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))
                bands.append(band_keys(sketch(items)) if len(items) else [])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), pa.array(counts, pa.int64()), pa.array(ones, pa.int64()),
                 pa.array(twos, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sign, "doc long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc, shingles) with all shingle hashes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(block.column("text"), size)]
            yield pa.RecordBatch.from_arrays([block.column("doc"), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["doc", "shingles"])

    return docs.mapInArrow(collect, "doc long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` similarity."""
    joined = (pairs.select("a", "b").join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("one")), "a")
              .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("two")), "b"))
    common = F.size(F.array_intersect("one", "two"))
    return joined.filter(100 * common >= percent * (F.size("one") + F.size("two") - common)).select("a", "b")


def crossing(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs (a, b) that do not lie in one component yet."""
    def of(name: str) -> DataFrame:
        return components.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))

    labelled = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    return labelled.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def remaining_pairs(buckets: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs in one bucket but different components that may still be similar.

    Two sets that are similar enough share one of their rarest shingles. With
    similarity t and shingles in order of rarity, it is among the first
    n - ceil(2 t n / (1 + t)) + 1 of the smaller set and the first
    n - ceil(t n) + 1 of the larger one, and both sets have enough shingles
    from there on to reach the overlap they need. Only documents of buckets with
    several components take part, and pairs are formed within rare shingles,
    not within buckets. This finds every such link, and passes over the many
    documents that have one common passage.
    """
    labelled = buckets.join(components, buckets["doc"] == components["node"], "left").select(
        "bucket", "doc", F.coalesce("component", "doc").alias("component"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    open_docs = stored(labelled.join(mixed, "bucket", "left_semi").select("doc", "component").distinct(), "open-documents")
    items = stored(sets.join(open_docs, "doc").select("doc", "component", F.size("shingles").alias("n"),
                                                      F.explode("shingles").alias("shingle")), "open-shingles")
    spread = items.groupBy("shingle").agg(F.count(F.lit(1)).alias("spread"), F.min("component").alias("low"),
                                          F.max("component").alias("high"))
    ordered = (items.join(spread, "shingle").groupBy("doc", "component", "n")
               .agg(F.array_sort(F.collect_list(F.struct("spread", "shingle", (F.col("low") != F.col("high")).alias("open"))))
                    .alias("items")))


    def first(share: int, parts: int) -> Column:
        return F.col("n") - F.ceil(F.col("n") * F.lit(share) / parts).cast("int") + 1

    rare = (ordered.select("doc", "component", "n", F.posexplode(F.slice("items", F.lit(1), first(percent, 100))))
            .filter("col.open").select("doc", "component", "n", F.col("col.shingle").alias("shingle"),
                                       (F.col("n") - F.col("pos")).alias("rest"), (F.col("pos") < first(2 * percent, 100 + percent)).alias("rarest")))
    rare = stored(rare, "rare-shingles")
    small, large = rare.filter("rarest").alias("small"), rare.alias("large")
    return (small.join(large, (F.col("small.shingle") == F.col("large.shingle"))
                       & (F.struct("small.n", "small.doc") < F.struct("large.n", "large.doc"))
                       & (F.col("small.component") != F.col("large.component"))
                       & (F.col("small.n") * 100 >= F.col("large.n") * percent)
                       & (F.least("small.rest", "large.rest") * (100 + percent)
                          >= (F.col("small.n") + F.col("large.n")) * percent))
            .select(F.least("small.doc", "large.doc").alias("a"), F.greatest("small.doc", "large.doc").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                          percent: int = 75) -> DataFrame:
    """One row per input row: (doc_id, n_shingles, component_id, kept).

    Documents are linked if the Jaccard similarity of their sets of ``size``
    lower-cased words is at least ``percent``/100. ``component_id`` is the
    smallest id that links lead to; that document is the one ``kept``. Null
    and empty texts are linked with nothing and kept. A row without an id has
    no component and is kept. Rows that repeat an id share its component;
    other columns are ignored.

    Equal sets are folded into one document first. In each bucket documents
    are compared with the one there that shares most buckets with others,
    usually the source of the copies; whatever is not yet joined by that is
    settled exactly by ``remaining_pairs``. So a large group costs
    about one comparison per member, and no link is lost.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = stored(signatures(texts, size), "signatures")
    filled = signed.filter("doc IS NOT NULL AND n_shingles > 0")
    identity = ["n_shingles", "set_a", "set_b"]
    equal = filled.groupBy(*identity).agg(F.min("doc").alias("first"))
    folded = stored(filled.join(equal, identity).select("doc", "first").distinct(), "equal-sets")

    single = filled.join(folded.filter("doc = first").select("doc"), "doc", "left_semi")
    bands = single.select("doc", F.explode("bands").alias("bucket")).distinct()
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    buckets = stored(bands.join(shared, "bucket"), "buckets")
    reach = buckets.groupBy("doc").agg(F.sum("members").alias("reach"))
    centres = (buckets.join(reach, "doc").groupBy("bucket")
               .agg(F.max(F.struct("reach", (-F.col("doc")).alias("doc"))).alias("centre")))
    stars = stored(buckets.join(centres.select("bucket", (-F.col("centre.doc")).alias("a")), "bucket")
                   .filter("doc <> a").groupBy(F.col("doc").alias("b"), "a").agg(F.count(F.lit(1)).alias("bands")), "candidates")
    wanted = stored(buckets.select("doc").distinct(), "candidate-documents")
    sets = stored(full_sets(texts.join(wanted, texts["doc"] == wanted["doc"], "left_semi"), size)
                  .dropDuplicates(["doc"]), "shingle-sets")

    best = stars.groupBy("b").agg(F.max(F.struct("bands", (-F.col("a")).alias("a"))).alias("best"))
    links = stored(confirmed(best.select((-F.col("best.a")).alias("a"), "b"), sets, percent), "links")
    for find in (lambda found: crossing(stars, found), lambda found: remaining_pairs(buckets, found, sets, percent)):
        pairs = stored(find(connected_components(links)), "pairs")
        links = links.union(stored(confirmed(pairs, sets, percent), "links"))

    groups = connected_components(links.union(folded.select(F.col("first").alias("a"), F.col("doc").alias("b"))))
    component = F.coalesce("component", "doc")
    return signed.join(groups, signed["doc"] == groups["node"], "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
