"""Approximate nearest neighbours from balanced posting lists.

A sample of the vectors is halved again and again into groups of equal size, whose means are
the centroids. Every vector is filed in the list of its nearest centroid and, if it lies near
a boundary, in those of the next ones. A query reads only the lists whose centroids aren't
much further than the nearest. Centroids are found by a walk over a graph in memory, which links
each to those around it, so a vector is compared with a small part of them.

Lists are cut into parts of bounded size, and so are the queries of a list. Equal vectors are
searched once, and only the few with the smallest ids can be found, so groups of copies are
no burden. Similarities are computed anew from the vectors themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repurchase.llm.texts import checkpointed, map_batches, read_table

PART = 4096  # vectors or queries of one list that a task compares at once


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Centroids:
    """Unit vectors in the middle of the posting lists, each with the numbers of those nearest to it."""

    vectors: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> Centroids:
        """Halve ``sample`` until groups have at most ``size`` vectors, and take their means."""
        draw, groups, done = np.random.default_rng(0), [sample], []
        while groups:
            group = groups.pop()
            if len(group) <= size:
                done.append(group.mean(axis=0))
                continue
            ends = group[draw.choice(len(group), 2, replace=False)]
            for _ in range(6):  # two means, whose difference is the direction to cut across
                side = group @ (ends[0] - ends[1]) > (ends[0] - ends[1]) @ (ends[0] + ends[1]) / 2
                if side.all() or not side.any():
                    break
                ends = np.stack([group[side].mean(axis=0), group[~side].mean(axis=0)])
            order = np.argsort(group @ (ends[0] - ends[1]), kind="stable")
            groups += [group[order[: len(group) // 2]], group[order[len(group) // 2 :]]]
        centroids = np.array(done)
        return cls.linked(_unit(np.where(np.linalg.norm(centroids, axis=1, keepdims=True) > 0, centroids, 1.0)))

    @classmethod
    def linked(cls, vectors: np.ndarray, links: int = 16) -> Centroids:
        """Link each of ``vectors`` to the ``links`` nearest others."""
        links, found = min(links, len(vectors) - 1), []
        for start in range(0, len(vectors), 1024):
            near = vectors[start : start + 1024] @ vectors.T
            near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
            found.append(np.argpartition(-near, links - 1, axis=1)[:, :links] if links else np.zeros((len(near), 0), np.int64))
        return cls(vectors, np.concatenate(found))

    def nearest(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of the ``most`` nearest centroids found, or all if there are fewer, nearest first.

        The walk starts from a few centroids spread over all. It keeps the nearest ones met and follows the links of
        every one of them, until these lead to none that is nearer.
        """
        total, count = len(self.vectors), len(vectors)
        kept, most = min(total, max(most, 16)), min(total, most)
        starts = np.unique(np.linspace(0, total - 1, min(total, max(kept, int(16 * total**0.5)))).astype(np.int64))
        numbers, near = np.tile(starts, (count, 1)), vectors @ self.vectors[starts].T
        met, followed = np.zeros((count, total), bool), np.zeros(numbers.shape, bool)
        met[:, starts] = True
        while True:
            best = np.argpartition(-near, min(kept, near.shape[1]) - 1, axis=1)[:, :kept]
            numbers, near, followed = (np.take_along_axis(x, best, 1) for x in (numbers, near, followed))
            row, place = np.nonzero(~followed & (near > -np.inf))
            if not len(row):
                break
            followed[row, place] = True
            ways = np.unique((row[:, None] * total + self.links[numbers[row, place]]).ravel())
            row, found = np.divmod(ways[~met.ravel()[ways]], total)
            met[row, found] = True
            sizes = np.bincount(row, minlength=count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            fresh, closeness = np.zeros((count, sizes.max()), np.int64), np.full((count, sizes.max()), -np.inf)
            fresh[row, place], closeness[row, place] = found, np.einsum("ij,ij->i", vectors[row], self.vectors[found])
            numbers, near = np.hstack([numbers, fresh]), np.hstack([near, closeness])
            followed = np.hstack([followed, np.zeros(fresh.shape, bool)])
        order = np.lexsort((numbers, -near), axis=1)[:, :most]
        return np.take_along_axis(numbers, order, 1), np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(near, order, 1)))

    def lists(self, vectors: np.ndarray, ratio: float, most: int) -> list[list[int]]:
        """For each unit vector the lists within ``ratio`` times the distance to the nearest, ``most`` at most."""
        found = []
        for start in range(0, len(vectors), 256):
            numbers, distances = self.nearest(vectors[start : start + 256], most)
            chosen = distances <= ratio * distances[:, :1] + 1e-12
            found += [row[keep].tolist() for row, keep in zip(numbers, chosen)]
        return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(vectors: DataFrame, per_list: int = 500, sample_per_list: int = 8, least_sample: int = 20_000) -> Centroids:
    """Centroids of lists with about ``per_list`` vectors.

    Beyond 10,000 lists their number grows as four times the root of that of the vectors, and lists grow with it.
    Centroids are fitted on ``sample_per_list`` vectors for each list, ``least_sample`` at least, chosen by a hash.
    """
    total = vectors.count()
    lists = math.ceil(min(total / per_list, max(10_000, 4 * total**0.5)))
    size = max(least_sample, sample_per_list * lists)
    hashed = F.xxhash64("vec_id")
    likely = vectors if total <= 2 * size else vectors.where(F.pmod(hashed, F.lit(1 << 30)) < int((1 << 30) * 1.5 * size / total))
    sample = likely.orderBy(hashed, "vec_id").limit(size).select("embedding").toArrow()["embedding"]
    return Centroids.fit(_unit(_matrix(sample)), max(1, len(sample) // lists))


def _filed(vectors: DataFrame, centroids: Centroids, ratio: float, most: int) -> DataFrame:
    """``vec_id``, ``embedding`` and ``list``: a row for each list that a vector belongs to."""

    def file(batch: pa.RecordBatch) -> dict:
        lists = centroids.lists(_unit(_matrix(batch["embedding"])), ratio, most) if batch.num_rows else []
        return {"vec_id": batch["vec_id"], "embedding": batch["embedding"], "lists": lists}

    filed = map_batches(vectors, file, "vec_id long, embedding array<double>, lists array<int>")
    return filed.select("vec_id", "embedding", F.explode("lists").alias("list"))


def _search(k: int):
    """Compares a part of a list with a part of its queries."""

    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(queries) and len(points):
            q, p, ids = _matrix(queries["embedding"]), _matrix(points["embedding"]), points["vec_id"].to_numpy()
            lengths = np.sqrt((p * p).sum(axis=1))
            for number, query, near in zip(queries["vec_id"].to_pylist(), q, _unit(q) @ _unit(p).T):
                least = np.partition(near, -k)[-k] if len(near) > k else -2
                likely = np.flatnonzero(near >= least - 1e-9)  # all that rounding could bring into the first k
                exact = (p[likely] * query).sum(axis=1) / (lengths[likely] * np.sqrt((query * query).sum()))
                best = np.lexsort((ids[likely], -exact))[:k]
                rows += zip([number] * len(best), ids[likely][best].tolist(), exact[best].tolist())
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({"query": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, ratio: float = 1.2, replicas: int = 8, query_ratio: float = 1.7, probes: int | None = None, centroids: Centroids | None = None) -> DataFrame:
    """The ``k`` nearest of ``vectors`` by cosine for each of ``queries``, both with ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. A vector
    isn't its own neighbour: rows with the query's id are left out. Rows without an id and vectors that
    are null, zero or hold null or infinite components take no part. All vectors must have one length.
    Repeated rows count once. ``ratio`` and ``replicas`` say in how many lists vectors near a boundary are
    filed. A query reads the lists whose centroids are at most ``query_ratio`` times as far as the nearest one,
    up to ``probes``: if not given, 64 or a 32nd of all, whichever is more.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).distinct()

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    points = prepared(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    points, asked = checkpointed(points), checkpointed(prepared(queries))
    empty = asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    if points.isEmpty() or asked.isEmpty():
        return empty
    centroids = centroids or fit_centroids(points)
    probes = probes or max(64, len(centroids.vectors) // 32)
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    filed = checkpointed(_filed(points, centroids, ratio, replicas))
    reading = checkpointed(_filed(distinct.select(F.col("query").alias("vec_id"), "embedding"), centroids, query_ratio, probes))

    parts = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias(name))
    sizes = F.broadcast(parts(filed, "point_parts").join(parts(reading, "query_parts"), "list"))  # a row for each list
    spread = lambda rows, own, other: rows.join(sizes, "list").select(
        "vec_id", "embedding", "list", F.pmod(F.xxhash64("vec_id"), own).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
    )
    keys = ["list", "point_parts", "query_parts"]
    met = spread(reading, "query_parts", "point_parts").groupBy(*keys).cogroup(spread(filed, "point_parts", "query_parts").groupBy(*keys))
    found = met.applyInArrow(_search(k + 1), "query long, vec_id long, score double").distinct()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.withColumnRenamed("vec_id", "query_id").join(distinct, "embedding").select("query_id", "query").join(found, "query")
        .where("query_id != vec_id").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, to look for related items and leaks."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
