"""Approximate nearest neighbours by inner product: probed lists scanned dimension by dimension.

Vectors get one more component that makes their lengths equal, so the largest inner product is the
smallest distance, and are then rotated at random, so that any first d of their D dimensions are a fair
sample of the distance. They lie in lists around k-means centres. Within each probed list the distances to
a query are summed over column blocks; after each block a hypothesis test drops the candidates whose
partial distance says that they are farther than the neighbours already known. Lists are scanned in slices,
each with the neighbours found in those before it; the first list of a query gives the bound for all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lanes.llm.common import checkpointed, written

COLUMNS = 16  # dimensions in a column block
DOUBT = 2.1  # standard errors by which a partial distance must exceed the bound
SAMPLE_ROWS = 16_384  # vectors from which the lists are learnt
LIST_ROWS = 2_048  # aimed at; lists are dealt out in blocks of this size
SLICE_ROWS = 256  # candidates of a block after which its bounds are tightened
PAIR_VALUES = 1 << 21  # components of vector pairs that are multiplied at once
QUERY_ROWS = 1_024  # queries that are compared with a block at once
_HITS = "array<struct<nearness:double,vec_id:long>>"


@dataclass(frozen=True)
class Index:
    """Rotation and centres of the lists, all for vectors of `length` after their added component."""

    rotation: np.ndarray
    centres: np.ndarray
    length: float
    probes: int

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        added = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, added]) @ self.rotation

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors * (self.length / np.sqrt((vectors**2).sum(1)))[:, None]
        return np.column_stack([scaled, np.zeros(len(vectors))]) @ self.rotation

    def order(self, points: np.ndarray) -> np.ndarray:
        """Lists by distance of their centre from each point."""
        return np.argsort((self.centres**2).sum(1) - 2 * points @ self.centres.T, axis=1, kind="stable")


def learn_index(sample: np.ndarray, length: float, rows: int, neighbours: int, recall: float = 0.98, seed: int = 3) -> Index:
    """Learns lists for `rows` vectors, and how many to probe for `recall` of the neighbours within the sample."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Index(rotation, np.zeros((1, len(rotation))), length, 1)
    points = index.stored(sample)
    lists = int(np.clip(rows // LIST_ROWS, 1, max(1, len(points) // 16)))
    centres = points[random.choice(len(points), lists, replace=False)]
    for _ in range(8):
        nearest = Index(rotation, centres, length, 1).order(points)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=lists)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    index = Index(rotation, centres, length, 1)
    home = index.order(points)[:, 0]
    tried = random.choice(len(points), min(256, len(points)), replace=False)
    near = np.argsort(-(sample[tried] @ sample.T), axis=1)[:, 1 : neighbours + 1]
    places = np.argsort(index.order(index.asked(sample[tried])), axis=1)  # of each list among the probes
    needed = np.take_along_axis(places, home[near], axis=1) + 1
    return Index(rotation, centres, length, int(np.quantile(needed, recall, method="higher")) if needed.size else lists)


def scan(stored: np.ndarray, asked: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that no test drops; `bounds` are squared distances."""
    width = stored.shape[1]
    left, right = (np.repeat(np.arange(len(asked)), len(stored)), np.tile(np.arange(len(stored)), len(asked)))
    partial = np.zeros(len(left))
    for first in range(0, width, COLUMNS):
        last = min(first + COLUMNS, width)
        a, b = asked[:, first:last], stored[:, first:last]
        if 4 * len(left) > len(asked) * len(stored):
            block = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
            partial += block[left, right]
        else:
            partial += ((a[left] - b[right]) ** 2).sum(1)
        doubt = (1 + DOUBT / np.sqrt(last)) ** 2 if last < width else 1 + 1e-9
        kept = partial * (width / last) <= doubt * bounds[left]
        left, right, partial = left[kept], right[kept], partial[kept]
    return left, right


def inner_products(left: np.ndarray, right: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Of the vectors `left[rows]` and `right[others]`, pair by pair, without a copy of all of them."""
    step = max(1, PAIR_VALUES // left.shape[1])
    parts = [np.einsum("ij,ij->i", left[rows[k : k + step]], right[others[k : k + step]]) for k in range(0, len(rows), step)]
    return np.concatenate(parts) if parts else np.zeros(0)


def search_block(index: Index, vectors: np.ndarray, queries: np.ndarray, known: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `most` vectors nearest to each query, with ties at the last place: (query, vector, inner product), best first.

    `known` has an inner product for each query that those found must reach. It rises with every slice.
    """
    stored, asked, known = index.stored(vectors), index.asked(queries), known.copy()
    scale = 2 * index.length / np.sqrt((queries**2).sum(1))
    left, right, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for first in range(0, len(vectors), SLICE_ROWS):
        # A known inner product as a squared distance between the lengthened vectors.
        bounds = np.maximum(2 * index.length**2 - scale * known, 0) + 1e-9 * index.length**2
        query, place = scan(stored[first : first + SLICE_ROWS], asked, bounds)
        place = place + first
        left, right, scores = np.append(left, query), np.append(right, place), np.append(scores, inner_products(queries, vectors, query, place))
        order = np.lexsort((right, -scores, left))
        left, right, scores = left[order], right[order], scores[order]
        starts = np.searchsorted(left, np.arange(len(queries) + 1))
        full = np.flatnonzero(np.diff(starts) >= most)
        known[full] = np.maximum(known[full], scores[starts[full] + most - 1])
        kept = scores >= known[left]
        left, right, scores = left[kept], right[kept], scores[kept]
    return left, right, scores


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """For each row that `is_query` selects, its nearest other rows: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and embedding. `score` is the inner product of the original vectors in double
    precision; ties go to the smaller vec_id. Rows without vec_id, and vectors that are null, zero, hold null or
    non-finite components or are not of the most frequent length, take no part. Equal vectors are searched
    once, whatever their number. An empty table gives no rows; other columns are ignored.
    """
    spark, most = vectors.sparkSession, neighbours + 1
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (sizes["n"] if sizes else 0))
    firsts = rows.select("vec_id", "vector").distinct()
    firsts = firsts.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= most)
    classes = firsts.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    classes = written(classes.select(F.col("ids")[0].alias("node"), "ids", "vector"), "vectors")
    asked = checkpointed(rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").distinct().join(classes.select("node", "vector"), "vector").select("query_id", "node"))

    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, length = classes.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = learn_index(_matrix(sample), length, count, neighbours)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = index.order(index.stored(_matrix(batch["vector"])))[:, 0]
                yield batch.append_column("list", pa.array(lists, pa.int32()))

    placed = written(classes.mapInArrow(assign, "node long, ids array<long>, vector array<double>, list int"), "vector_lists")
    rows_in = np.zeros(len(index.centres), np.int64)
    for number, n in placed.groupBy("list").count().collect():
        rows_in[number] = n

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = index.order(index.asked(_matrix(batch["vector"])))
                before = np.cumsum(rows_in[order], axis=1) - rows_in[order]
                first = before < most  # lists until as many vectors are seen as are wanted
                chosen = (first | (np.arange(order.shape[1]) < index.probes)) & (rows_in[order] > 0)
                query, place = np.nonzero(chosen)
                columns = [batch["node"].take(pa.array(query)), pa.array(order[query, place], pa.int32()), pa.array(first[query, place])]
                yield pa.record_batch(columns, names=["node", "list", "first"])

    queries = classes.join(asked.select("node").distinct(), "node").select("node", "vector")
    probes = checkpointed(queries.mapInArrow(probe, "node long, list int, first boolean"))

    def compare(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found, nodes = [], []
        if candidates.num_rows and wanted.num_rows:
            x, q, ids = _matrix(candidates["vector"]), _matrix(wanted["vector"]), candidates["ids"].to_pylist()
            left, right, scores = search_block(index, x, q, wanted["bound"].to_numpy(), most)
            starts = np.searchsorted(left, np.arange(len(q) + 1))
            for k, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                if a < b:
                    hits = sorted((-float(scores[p]), i) for p in range(a, b) for i in ids[right[p]])[:most]
                    found.append([{"nearness": s, "vec_id": i} for s, i in hits])
                    nodes.append(wanted["node"][k].as_py())
        hit = pa.list_(pa.struct([("nearness", pa.float64()), ("vec_id", pa.int64())]))
        return pa.table({"node": pa.array(nodes, pa.int64()), "hits": pa.array(found, hit)})

    def searched(probes: DataFrame, bounds: DataFrame) -> DataFrame:
        """Best hits of each query in each block of its lists; both sides of a list are dealt out in blocks."""
        asked_in = probes.groupBy("list").agg(F.ceil(F.count("*") / F.lit(QUERY_ROWS)).cast("int").alias("down"))
        grid = placed.groupBy("list").agg(F.ceil(F.count("*") / F.lit(LIST_ROWS)).cast("int").alias("across")).join(asked_in, "list")
        block = lambda c: F.pmod(F.xxhash64("node"), F.col(c)).cast("int")
        every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
        left = placed.join(F.broadcast(grid), "list").withColumn("x", block("across")).withColumn("y", every("down"))
        right = probes.join(F.broadcast(grid), "list").withColumn("y", block("down")).withColumn("x", every("across"))
        right = right.join(queries, "node").join(bounds, "node", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
        left = left.select("list", "x", "y", "ids", "vector").groupBy("list", "x", "y")
        return left.cogroup(right.select("list", "x", "y", "node", "vector", "bound").groupBy("list", "x", "y")).applyInArrow(compare, f"node long, hits {_HITS}")

    def best(hits: DataFrame) -> DataFrame:
        return hits.groupBy("node").agg(F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, most).alias("hits"))

    near = checkpointed(best(searched(probes.where("first"), queries.select("node", F.lit(float("-inf")).alias("bound")))))
    bounds = near.select("node", F.when(F.size("hits") == most, -F.element_at("hits", -1)["nearness"]).alias("bound"))
    hits = best(near.unionByName(searched(probes.where("not first"), bounds)))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, neighbours)
    ranked = asked.join(hits, "node").select("query_id", F.posexplode(others).alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.nearness")).alias("score"))
