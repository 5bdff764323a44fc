"""Best-fit packing of pieces into fixed-size training sequences.

Only lengths decide how pieces fit together, and there are at most ``size``
different ones. The plan is therefore made on the histogram of lengths:
each layout (a few lengths that share a sequence) is used as many times at
once as the supply allows. The pieces themselves are then numbered within
their length, in parallel, and look up their place in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from driftwood.llm.storage import stored
from driftwood.llm.tokens import default_tokenizer, token_pieces


class Supply:
    """How many pieces of each length are left."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, dtype=np.int64)
        for length, count in counts.items():
            self.left[length] = count

    def uses(self, parts: list[int]) -> int:
        """How often all of ``parts`` can be taken together."""
        lengths, needed = np.unique(parts, return_counts=True)
        return int((self.left[lengths] // needed).min())

    def take(self, parts: list[int], times: int) -> None:
        np.subtract.at(self.left, parts, times)


def exact_partners(supply: Supply, first: int, gap: int) -> list[int] | None:
    """One, two or three lengths that are available beside ``first`` and sum to ``gap``."""
    def fits(parts: list[int]) -> bool:
        return supply.uses([first, *parts]) > 0

    if supply.left[gap] and fits([gap]):
        return [gap]
    low = np.arange(1, gap // 2 + 1)
    for a in low[(supply.left[low] > 0) & (supply.left[gap - low] > 0)][::-1]:
        if fits([gap - int(a), int(a)]):
            return [gap - int(a), int(a)]
    present = np.flatnonzero(supply.left[:gap - 1]) if gap > 2 else np.zeros(0, np.int64)
    for c in present[::-1]:
        rest = gap - int(c)
        low = np.arange(1, rest // 2 + 1)
        for a in low[(supply.left[low] > 0) & (supply.left[rest - low] > 0)][::-1]:
            if fits([int(c), rest - int(a), int(a)]):
                return [int(c), rest - int(a), int(a)]
    return None


def plan_layouts(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Layouts and how many sequences use each; every piece is placed once.

    Long lengths come first. Each looks for partners that fill its gap
    exactly: a single length, a pair, then a triple. What finds no exact
    partners is packed by best fit: again and again the longest length left
    that fits the gap. The work depends on the number of lengths, not of
    pieces.
    """
    supply = Supply(counts, size)
    layouts = []

    def use(parts: list[int]) -> None:
        times = supply.uses(parts)
        supply.take(parts, times)
        layouts.append((parts, times))

    if supply.left[size]:
        use([size])
    for first in range(size - 1, 0, -1):
        while supply.left[first] and (parts := exact_partners(supply, first, size - first)):
            use([first, *parts])
    while (present := np.flatnonzero(supply.left)).size:
        parts, gap = [int(present[-1])], size - int(present[-1])
        taken = {parts[0]: 1}
        while gap:
            fitting = [n for n in present[:np.searchsorted(present, gap, side="right")][::-1]
                       if supply.left[n] > taken.get(int(n), 0)]
            if not fitting:
                break
            best = int(fitting[0])
            repeat = min(gap // best, int(supply.left[best]) - taken.get(best, 0))
            parts += [best] * repeat
            taken[best] = taken.get(best, 0) + repeat
            gap -= best * repeat
        use(parts)
    return layouts


def place_table(layouts: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each length, which run of its pieces goes to which sequences and offset.

    One row per part of a layout: the pieces of ``length`` numbered from
    ``rank`` on go to sequences ``sequence``, ``sequence`` + 1, ... at
    ``offset``. Sorted by length and rank.
    """
    rows, used, sequence = [], {}, 0
    for parts, times in layouts:
        offset = 0
        for length in parts:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def extended(df: DataFrame, *names: str) -> StructType:
    """The schema of ``df`` with further columns of whole numbers."""
    return StructType([*df.schema.fields, *(StructField(n, LongType()) for n in names)])


def number_pieces(pieces: DataFrame, length: str) -> DataFrame:
    """Give every piece a number from 0 among those of its length, written to shared storage.

    Tasks count their own pieces in passing; the counts, a few numbers per
    task, are then summed up to offsets. No length is gathered in one task.
    """
    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            rank = np.empty(batch.num_rows, dtype=np.int64)
            for i, n in enumerate(batch.column(length).to_pylist()):
                rank[i] = seen[n] = seen.get(n, -1) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rank)], names=[*batch.schema.names, "_rank"])

    pieces = pieces.withColumn("_task", F.spark_partition_id())
    counted = stored(pieces.mapInArrow(count_up, extended(pieces, "_rank")), "counted-pieces")
    tasks = counted.groupBy("_task", length).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(length).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("_task", length, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (counted.join(tasks, ["_task", length])
            .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_task", "_before"))


def pack(pieces: DataFrame, size: int = 2048, length: str = "length") -> DataFrame:
    """Place every piece in a sequence of at most ``size``: adds ``sequence_id`` and ``offset``.

    The places of a sequence are gapless from 0. Columns of those names in
    ``pieces`` are replaced; all others pass through. Pieces of equal length
    are interchangeable, so repeated rows get places of their own. Lengths
    must lie between 1 and ``size``; an empty table stays empty.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = number_pieces(pieces.select(*[F.col(f"`{c}`") for c in columns]), length)
    # at most ``size`` rows, however many pieces there are
    counts = {r[length]: r["n"] for r in numbered.groupBy(length).agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(n is None or not 0 < n <= size for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {size}")
    places = place_table(plan_layouts(counts, size))
    order = places["length"] << 44 | places["rank"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            wanted = batch.column(length).to_numpy().astype(np.int64) << 44 | rank
            run = np.searchsorted(order, wanted, side="right") - 1
            sequence = places["sequence"][run] + rank - places["rank"][run]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(places["offset"][run])],
                names=[*columns, "sequence_id", "offset"])

    payload = numbered.select(*[F.col(f"`{c}`") for c in columns])
    return numbered.mapInArrow(look_up, extended(payload, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2048 tokens."""
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
