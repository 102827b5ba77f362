"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector is projected on a few Gaussian directions; its bucket in a table is the
cell of a grid over these projections, shifted at random.  A query doesn't search its
own bucket only: it visits buckets in the order in which they are likely to hold its
neighbours, until the likelihood of having met a neighbour reaches ``FOUND``.  The
candidates of all tables are merged and ranked by their exact inner product.

The likelihoods need to know how near the neighbours of a query are.  That is
estimated for each query from a sample of ``SAMPLE`` vectors at most, carried on to
the size of the whole table.  Close neighbours take a few buckets, far ones many:
random vectors have no near neighbours, and a query then visits most of the table.

Vectors of any length are lifted to the unit sphere, where the largest inner product
belongs to the nearest point.  Buckets are searched in blocks of ``BLOCK`` vectors
by ``QUERIES`` queries, so a bucket with a third of all vectors is many tasks.  Queries
that found fewer neighbours than wanted search all vectors, in the same blocks.

Vectors that are null, empty, zero or hold a null or non-finite component take no
part, and neither do rows with a null id.  Of rows that repeat an id one counts.  Shorter
vectors are compared as if they ended in zeros.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import shuffle_width, stored
from tidewater.sources.tables import load

#: Hash tables, vectors that a bucket holds on average, and width of a grid cell on the unit sphere.
TABLES, ROWS, WIDTH = 2, 1024, 1.0
#: How likely a query meets its farthest wanted neighbour in at least one table.
FOUND = 0.97
#: Vectors from which the nearness of neighbours is estimated.
SAMPLE = 4096
#: Vectors and queries that are compared at once.
BLOCK, QUERIES = 1024, 4096

_RESULT = "query_id bigint, ids array<bigint>, scores array<double>"


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of (vec_id, embedding) that take part, one for each id, all of one length."""
    plain = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = plain.where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)) \
        .groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    rows = stored(rows, "vectors")
    longest = rows.agg(F.max(F.size("embedding")), F.min(F.size("embedding"))).first()
    if longest[0] != longest[1]:
        filled = F.array_repeat(F.lit(0.0), F.lit(longest[0]) - F.size("embedding"))
        rows = rows.withColumn("embedding", F.concat("embedding", filled))
    return rows


def matrix(column: pa.Array) -> np.ndarray:
    """A row for each vector of a column of equally long ones."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def on_sphere(x: np.ndarray, largest: float | np.ndarray) -> np.ndarray:
    """Vectors of length up to ``largest`` on the unit sphere, one dimension up."""
    x = x / largest
    return np.column_stack([x, np.sqrt(np.maximum(0.0, 1.0 - (x * x).sum(axis=1)))])


class Grid:
    """The hash functions: ``TABLES`` grids over ``axes`` Gaussian projections each."""

    def __init__(self, dimension: int, axes: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.axes = axes
        self.directions = random.standard_normal((TABLES, dimension + 1, axes))
        self.shifts = random.random((TABLES, axes)) * WIDTH

    def projected(self, x: np.ndarray, table: int) -> np.ndarray:
        return x @ self.directions[table]

    def cells(self, x: np.ndarray, table: int) -> np.ndarray:
        return np.floor((self.projected(x, table) + self.shifts[table]) / WIDTH).astype(np.int64)

    def visited(self, query: np.ndarray, table: int, near: float, enough: float) -> list[tuple[int, ...]]:
        """Cells in the order of how likely they hold a point whose inner product with the
        ``query`` is ``near``, until all together are ``enough`` likely."""
        spread = math.sqrt(max(1.0 - near * near, 1e-4))
        odds = []
        for at, shift, length in zip(self.projected(query, table), self.shifts[table],
                                     np.linalg.norm(self.directions[table], axis=0)):
            # Of a point at that nearness, the projection is normal around the query's, drawn to 0.
            scale = spread * length / math.sqrt(len(query))
            middle = near * at + shift
            first = math.floor((middle - 4 * scale) / WIDTH)
            edges = [0.5 * math.erf((c * WIDTH - middle) / scale / math.sqrt(2))
                     for c in range(first, math.floor((middle + 4 * scale) / WIDTH) + 2)]
            odds.append(sorted(((b - a, first + i) for i, (a, b) in enumerate(zip(edges, edges[1:]))), reverse=True))
        start = (0,) * self.axes
        waiting = [(-math.prod(o[0][0] for o in odds), start, 0)]
        out, met = [], 0.0
        while waiting and met < enough:  # each step moves one axis on, never an earlier one: no cell comes twice
            chance, ranks, last = heapq.heappop(waiting)
            out.append(tuple(o[r][1] for o, r in zip(odds, ranks)))
            met -= chance
            for axis in range(last, self.axes):
                if ranks[axis] + 1 < len(odds[axis]) and odds[axis][ranks[axis]][0] > 0:
                    heapq.heappush(waiting, (chance * odds[axis][ranks[axis] + 1][0] / odds[axis][ranks[axis]][0],
                                             ranks[:axis] + (ranks[axis] + 1,) + ranks[axis + 1:], axis))
        return out


def nearness(queries: np.ndarray, sample: np.ndarray, rows: int, wanted: int) -> np.ndarray:
    """Estimated inner product of each query with its neighbour number ``wanted`` among ``rows`` points.

    The distances to the nearest points of the sample tell how many dimensions the
    points fill around the query, and so how much nearer the neighbours of a larger set are.
    """
    some = min(max(wanted, 2), len(sample))
    far = np.sqrt(np.maximum(0.0, 2 - 2 * np.partition(queries @ sample.T, len(sample) - some, axis=1)[:, -some:]))
    last = np.maximum(far.max(axis=1), 1e-6)
    growth = np.log(last[:, None] / np.maximum(far, 1e-6)).sum(axis=1) / max(some - 1, 1)  # 1 / dimensions
    share = min(1.0, wanted / rows) * len(sample) / some
    return 1 - np.minimum(last * share ** np.minimum(growth, 1.0), 2.0) ** 2 / 2


def _compared(key: tuple, vectors: pa.Table, queries: pa.Table, wanted: int) -> pa.Table:
    """For each query the nearest vectors of one block: largest exact product first, then smallest id."""
    if not len(vectors) or not len(queries):
        return pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())),
                         "scores": pa.array([], pa.list_(pa.float64()))})
    x, ids = matrix(vectors["embedding"].combine_chunks()), vectors["vec_id"].to_numpy()
    q, own = matrix(queries["embedding"].combine_chunks()), queries["vec_id"].to_numpy()
    score = q @ x.T
    score[own[:, None] == ids] = -np.inf
    least = np.partition(score, max(0, len(ids) - wanted), axis=1)[:, max(0, len(ids) - wanted)]
    slack = 1e-9 * (np.abs(q).sum(axis=1) * np.abs(x).max())
    row, column = np.nonzero((score >= (least - slack)[:, None]) & np.isfinite(score))
    exact = (q[row] * x[column]).sum(axis=1)
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    starts = np.searchsorted(row, np.arange(len(own) + 1))
    best = np.arange(len(row)) - starts[row] < wanted
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[best], minlength=len(own)))]), pa.int32())
    return pa.table({"query_id": own, "ids": pa.ListArray.from_arrays(offsets, pa.array(ids[column[best]])),
                     "scores": pa.ListArray.from_arrays(offsets, pa.array(exact[best]))})


def _merged(rows: pa.Table, wanted: int) -> pa.Table:
    """The best of all blocks for each query; a vector that several tables found counts once."""
    counts = rows["ids"].combine_chunks().value_lengths().to_numpy()
    query = np.repeat(rows["query_id"].to_numpy(), counts)
    ids, scores = (rows[c].combine_chunks().flatten().to_numpy() for c in ("ids", "scores"))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    new = np.append(True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]))[:len(query)]
    query, ids, scores = query[new], ids[new], scores[new]
    rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
    best = rank <= wanted
    return pa.table({"query_id": query[best], "rank": rank[best].astype(np.int32), "vec_id": ids[best], "score": scores[best]})


def _searched(vectors: DataFrame, queries: DataFrame, keys: list[str], wanted: int) -> DataFrame:
    """Compare queries and vectors with equal ``keys``, in blocks of bounded size."""
    sizes = vectors.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("high")) \
        .join(queries.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("wide")), keys)
    sizes = stored(sizes, "bucket-sizes")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    own = F.xxhash64("vec_id")
    x = vectors.join(sizes, keys).select(*keys, F.pmod(own, "high").alias("x_block"), every("wide").alias("q_block"), "vec_id", "embedding")
    q = queries.join(sizes, keys).select(*keys, F.pmod(own, "wide").alias("q_block"), every("high").alias("x_block"), "vec_id", "embedding")
    by = [*keys, "x_block", "q_block"]
    return x.groupBy(*by).cogroup(q.groupBy(*by)).applyInArrow(lambda k, a, b: _compared(k, a, b, wanted), _RESULT)


def nearest_vectors(vectors: DataFrame, every: int = 20, wanted: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors of each whose id is divisible by ``every``.

    ``vectors`` has vec_id and embedding.  A query never finds itself.  Ranks go by
    inner product, the largest first, then by id.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    facts = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding")),
                     F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)))).first()
    total, dimension, largest = facts[0], facts[1] or 1, facts[2] or 1.0
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    sample = on_sphere(matrix(drawn["embedding"].combine_chunks()), largest) if total else np.zeros((1, dimension + 1))
    # A grid of cells as wide as the spread of the projections holds about 2 bits an axis.
    grid = Grid(dimension, max(1, round(math.log2(max(total, 1) / ROWS) / 2)))
    enough = 1 - (1 - FOUND) ** (1 / TABLES)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = on_sphere(matrix(batch["embedding"]), largest)
            for table in range(TABLES):
                yield pa.record_batch({"grid": np.full(len(x), table, np.int32), "cell": pa.array(grid.cells(x, table).tolist(), pa.list_(pa.int64())),
                                       "vec_id": batch["vec_id"], "embedding": batch["embedding"]})

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch["embedding"])
            x = on_sphere(x, np.linalg.norm(x, axis=1)[:, None])  # their length doesn't change the ranks
            near = nearness(x, sample, total, wanted)
            for table in range(TABLES):
                cells = [grid.visited(q, table, n, enough) for q, n in zip(x, near)]
                counts = [len(c) for c in cells]
                yield pa.record_batch({"grid": np.full(sum(counts), table, np.int32),
                                       "cell": pa.array([c for some in cells for c in some], pa.list_(pa.int64())),
                                       "vec_id": np.repeat(batch["vec_id"].to_numpy(), counts)})

    queries = rows.where(F.col("vec_id") % every == 0)
    index = rows.mapInArrow(hashed, "grid int, cell array<bigint>, vec_id bigint, embedding array<double>")
    probes = queries.repartition(shuffle_width(spark)).mapInArrow(probed, "grid int, cell array<bigint>, vec_id bigint")
    probes = stored(probes.join(index.select("grid", "cell").distinct(), ["grid", "cell"], "left_semi"), "probes")
    found = _searched(index, probes.join(queries, "vec_id"), ["grid", "cell"], wanted)
    found = stored(_ranked(found, wanted), "neighbours")
    full = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min(wanted, total - 1))
    short = stored(queries.join(full, F.col("vec_id") == F.col("query_id"), "left_anti"), "short-queries")
    if total > 1 and short.limit(1).count():
        everywhere = F.lit(0).alias("grid")
        rest = _ranked(_searched(rows.select("*", everywhere), short.select("*", everywhere), ["grid"], wanted), wanted)
        found = found.join(short.select("vec_id").withColumnRenamed("vec_id", "query_id"), "query_id", "left_anti").unionByName(rest)
    return found


def _ranked(found: DataFrame, wanted: int) -> DataFrame:
    part = F.pmod(F.xxhash64("query_id"), F.lit(16 * shuffle_width(found.sparkSession)))
    return found.groupBy(part).applyInArrow(lambda rows: _merged(rows, wanted), "query_id bigint, rank int, vec_id bigint, score double")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(load(spark, root, "embeddings").select("vec_id", "embedding"))
