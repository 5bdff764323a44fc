"""Exact search for the largest inner products with a tree of metric nodes.

The tree has three levels. Vectors belong to the nearest of a bounded number
of pivots; the vectors of a pivot are cut into pages along their distance to
it; a page has a routing vector, a covering radius and its vectors in the
order of their distance to the routing vector. For vectors of known length a
least inner product is a greatest distance, so the triangle inequality on
these stored distances rules out pivots, pages and parts of pages without
computing a product.

A query looks at the node that holds it first. The scores found there bound
what any other node must offer, and only nodes that can offer it are visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import stored

PAGE_ROWS = 8192
MOST_PIVOTS = 1024

#: Distances are rounded, so a node is ruled out only if it misses the bound by more than this share.
SLACK = 1e-9

PAGE = ("pivot int, longest double, reach double, radius double, route binary, "
        "ids binary, vectors binary, apart binary, asks binary")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` numbers per list, shorter ones filled up with zeros."""
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every point."""
    squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores, ties to the smaller id; minus infinity never counts."""
    found = np.flatnonzero(scores > -np.inf)
    if len(found) > top:
        found = found[scores[found] >= np.partition(scores[found], -top)[-top]]
    return found[np.lexsort((ids[found], -scores[found]))][:top]


def build_pages(rows: DataFrame, pivots: np.ndarray, page_rows: int) -> DataFrame:
    """The leaves of the tree, one row per page.

    Rows are sorted by pivot, distance to it and id over the whole table, and
    a page is a stretch of them, so a pivot near which most vectors lie has
    many pages in many tasks.
    """
    width = pivots.shape[1]

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            to_pivots = distances(vectors, pivots)
            nearest = to_pivots.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("asks"), pa.array([v.tobytes() for v in vectors], pa.binary()),
                 pa.array(nearest.astype(np.int32)), pa.array(to_pivots[np.arange(len(nearest)), nearest])],
                names=["id", "asks", "vector", "pivot", "apart"])

    def page(rows: pa.Table) -> pa.RecordBatch:
        ids, asks = rows.column("id").to_numpy(), rows.column("asks").to_numpy()
        vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float64).reshape(len(ids), width)
        route = vectors[distances(vectors, vectors.mean(0)[None])[:, 0].argmin()]
        apart = distances(vectors, route[None])[:, 0]
        order = np.argsort(apart, kind="stable")
        values = [int(rows.column("pivot")[0].as_py()), float(np.sqrt((vectors ** 2).sum(1).max())),
                  float(rows.column("apart").to_numpy().max()), float(apart.max()), route.tobytes(),
                  ids[order].tobytes(), vectors[order].tobytes(), apart[order].tobytes(), asks[order].tobytes()]
        kinds = [pa.int32()] + [pa.float64()] * 3 + [pa.binary()] * 5
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                          names=[c.split()[0] for c in PAGE.split(", ")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            own = pa.Table.from_batches([batch])
            held = own if held is None else pa.concat_tables([held, own])
            while held.num_rows:
                first = int(np.searchsorted(held.column("pivot").to_numpy(), held.column("pivot")[0].as_py(), side="right"))
                if first == held.num_rows < page_rows:
                    break
                yield page(held.slice(0, min(first, page_rows)))
                held = held.slice(min(first, page_rows))
        if held is not None and held.num_rows:
            yield page(held)

    placed = rows.mapInArrow(attach, "id long, asks boolean, vector binary, pivot int, apart double")
    order = ["pivot", "apart", "id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, PAGE)


def opened(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a page or of a block of queries."""
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.float64).reshape(-1, width)


def send_queries(pages: DataFrame, pivots: np.ndarray, top: int) -> DataFrame:
    """The queries of every page, with the score to beat, for each pivot that may beat it.

    The score to beat is the ``top``-th highest within the query's own page.
    The least distance that a pivot's vectors can have follows from its
    covering radius.
    """
    width = pivots.shape[1]
    nodes = pages.groupBy("pivot").agg(F.max("longest"), F.max("reach")).collect()  # at most one row per pivot
    which = np.array([n[0] for n in nodes], dtype=np.int64)
    longest, reach = (np.array([n[k] for n in nodes]) for k in (1, 2))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = opened(row, width)
                asks = np.frombuffer(row["asks"], np.bool_)
                if not asks.any():
                    continue
                own, queries = ids[asks], vectors[asks]
                scores = queries @ vectors.T
                scores[own[:, None] == ids] = -np.inf
                beat = np.full(len(own), -np.inf)
                if len(ids) > top:
                    beat = np.partition(scores, -top, axis=1)[:, -top]
                farthest = greatest_distance(queries, beat, longest)
                near = distances(queries, pivots[which]) - reach <= farthest
                for node in np.flatnonzero(near.any(0)):
                    mine = near[:, node]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([which[node]], pa.int32())]
                        + [pa.array([v[mine].tobytes()], pa.binary()) for v in (own, queries, beat)],
                        names=["pivot", "ids", "vectors", "beat"])

    return pages.select("ids", "vectors", "asks").mapInArrow(send, "pivot int, ids binary, vectors binary, beat binary")


def greatest_distance(queries: np.ndarray, beat: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """How far from each query a vector of at most each length may lie and still reach the score to beat."""
    size = (queries ** 2).sum(1)[:, None] + longest ** 2
    return np.sqrt(np.maximum(size - 2 * beat[:, None], 0) + SLACK * size)


def visit(visits: DataFrame, pages: DataFrame, width: int, top: int) -> DataFrame:
    """The best rows of each visited page for each query sent to its pivot."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = opened(row, width)
                own, queries = opened({"ids": row["query_ids"], "vectors": row["queries"]}, width)
                beat, apart = np.frombuffer(row["beat"], np.float64), np.frombuffer(row["apart"], np.float64)
                to_route = distances(queries, np.frombuffer(row["route"], np.float64)[None])[:, 0]
                farthest = greatest_distance(queries, beat, np.array([row["longest"]]))[:, 0]
                low = np.searchsorted(apart, to_route - farthest)
                high = np.searchsorted(apart, to_route + farthest, side="right")
                open_ = np.flatnonzero(low < high)
                if not len(open_):
                    continue
                first, last = low[open_].min(), high[open_].max()
                scores = queries[open_] @ vectors[first:last].T
                scores[(scores < beat[open_, None]) | (own[open_, None] == ids[first:last])] = -np.inf
                found = [best(s, ids[first:last], top) for s in scores]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own[open_], [len(f) for f in found])), pa.array(ids[first:last][np.concatenate(found)]),
                     pa.array(np.concatenate([s[f] for s, f in zip(scores, found)]).astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    sent = visits.select("pivot", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "beat")
    leaves = pages.select("pivot", "longest", "route", "ids", "vectors", "apart")
    return sent.join(leaves, "pivot").drop("pivot").mapInArrow(search, "query_id long, vec_id long, score long")


def largest_products(rows: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", top: int = 5,
                     steps: int = 256, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Each query row's ``top`` highest inner products with the other rows: (query_id, rank, vec_id, score).

    ``queries`` is a condition on ``rows``. Components are multiplied by
    ``steps`` and rounded down, so scores are whole numbers (exact below
    2^53); ties go to the smaller id. A shorter vector counts as if zeros
    followed. Rows without an id, vectors that are null and vectors that hold
    a null, NaN or infinite component take no part; of rows with the same id
    the one with the least vector does. A query with fewer other rows has
    fewer results. Other columns are ignored.

    The tree is not fitted to a sample apart from its pivots (up to 1,024
    vectors), and every row is in it.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps_up = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    clean = (rows.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & whole)
             .select(F.col(key).cast("long").alias("id"), steps_up.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
             .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    clean = stored(clean, "search-vectors")
    n, width = clean.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    n_pivots = min(max(n // page_rows, 1), MOST_PIVOTS)
    chosen = clean.orderBy(F.xxhash64("id")).limit(n_pivots).select("vector").collect()
    pivots = np.zeros((max(len(chosen), 1), width))
    for k, (values,) in enumerate(chosen):
        pivots[k, :len(values)] = values
    pages = stored(build_pages(clean, pivots, page_rows), "search-pages")
    found = visit(send_queries(pages, pivots, top), pages, width, top)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five rows most alike to every fiftieth row of the embeddings table."""
    return largest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
