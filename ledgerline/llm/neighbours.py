"""Approximate nearest neighbours with balanced posting lists.

Vectors are stored in lists around centroids that a balanced clustering of a bounded sample
gives. A vector near the border of several lists is stored in each of them. To find the lists
for a vector, a best-first search walks a graph that links every centroid to its closest
ones. Of these lists a query reads those not much farther away than the nearest one, so a query
amid one list reads few and one between many reads more. How much farther is measured: some
queries are compared with all vectors, and the limit is set so that enough of the neighbours
found so are in the lists read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import require_checkpoint_dir


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares of huge and tiny values finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Unit centroids of about ``lists`` equally large parts of ``sample`` (unit vectors).

    A part is halved across the line between two centres until there are enough parts.
    """
    rng, done, todo = np.random.default_rng(seed), [], [(sample, lists)]
    while todo:
        points, parts = todo.pop()
        if parts <= 1 or len(points) < 2:
            mean = points.mean(axis=0)
            norm = np.linalg.norm(mean)
            done.append(mean / norm if norm else points[0])
            continue
        a, b = points[rng.choice(len(points), 2, replace=False)]
        for _ in range(8):
            side = points @ (a - b)
            order = np.argsort(side, kind="stable")
            half = len(points) * (parts // 2) // parts
            b, a = points[order[:half]].mean(axis=0), points[order[half:]].mean(axis=0)
        todo += [(points[order[:half]], parts // 2), (points[order[half:]], parts - parts // 2)]
    return np.array(done)


def _times_nearest(far: np.ndarray) -> np.ndarray:
    """Each row of distances by its first, which is the smallest."""
    return (far + 1e-12) / (far[:, :1] + 1e-12)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, and for each the numbers of the ones closest to it."""

    centroids: np.ndarray
    links: np.ndarray

    @staticmethod
    def build(centroids: np.ndarray, degree: int = 16) -> CentroidGraph:
        degree = min(degree, len(centroids))
        links = [np.argsort(-(centroids[at:at + 1000] @ centroids.T), axis=1)[:, :degree] for at in range(0, len(centroids), 1000)]
        return CentroidGraph(centroids, np.concatenate(links))

    def nearest(self, points: np.ndarray, width: int, starts: int = 16) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each of ``points``, nearest first, and their distances.

        All points advance together: each looks at the links of its best centroid that it
        has not looked at yet, until half as many again as wanted have all been looked at.
        """
        k = len(self.centroids)
        width = min(width, k)
        if width * self.links.shape[1] >= k:  # so many links lead to most centroids: compare all at once
            near = points @ self.centroids.T
            found = np.argsort(-near, axis=1, kind="stable")[:, :width]
            return found, np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(near, found, axis=1)))
        kept = min(k, width + max(8, width // 2))
        first = np.unique(np.linspace(0, k - 1, min(k, max(starts, kept))).astype(int))
        rows = np.arange(len(points))[:, None]
        found = np.broadcast_to(first, (len(points), len(first)))
        near = points @ self.centroids[first].T
        seen = np.zeros(found.shape, bool)
        while True:
            order = np.argsort(-near, axis=1, kind="stable")[:, :kept]
            found, near, seen = found[rows, order], near[rows, order], seen[rows, order]
            open_ = np.where(seen, -np.inf, near)
            best = open_.argmax(axis=1)
            if seen.all():
                return found[:, :width], np.sqrt(np.maximum(0, 2 - 2 * near[:, :width]))
            new = self.links[found[rows[:, 0], best]]
            seen[rows[:, 0], best] = True
            closeness = np.einsum("pd,pnd->pn", points, self.centroids[new])
            closeness[(new[:, :, None] == found[:, None, :]).any(axis=2)] = -np.inf
            found, near = np.concatenate([found, new], axis=1), np.concatenate([near, closeness], axis=1)
            seen = np.concatenate([seen, closeness == -np.inf], axis=1)

    def lists(self, points: np.ndarray, width: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Centroids near each of ``points``, and which of them are its lists: the nearest ``width``,
        without those more than ``ratio`` times as far as the nearest."""
        found, far = self.nearest(points, max(width, 8))
        return found, (np.arange(found.shape[1]) < width) & (_times_nearest(far) <= ratio)


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: present, not zero, every component a finite number."""
    return F.coalesce(F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _closest(rows: DataFrame, points: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` vectors of ``rows`` (``embedding``) closest to each of ``points``, by comparison with every row."""
    shared = rows.sparkSession.sparkContext.broadcast(points)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        scores, best = np.zeros((len(own), 0)), np.zeros((len(own), 0, own.shape[1]))
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                there = _unit(_vectors(batch.column(0).slice(at, 5000)))
                near = own @ there.T
                top = np.argsort(-near, axis=1)[:, :k]
                scores = np.concatenate([scores, np.take_along_axis(near, top, axis=1)], axis=1)
                order = np.argsort(-scores, axis=1)[:, :k]
                scores = np.take_along_axis(scores, order, axis=1)
                best = np.take_along_axis(np.concatenate([best, there[top]], axis=1), order[:, :, None], axis=1)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(own)), scores.shape[1]), pa.int32()), pa.array(scores.ravel()),
            pa.array(list(best.reshape(-1, own.shape[1])), pa.list_(pa.float64()))], ["point", "score", "embedding"])

    first = Window.partitionBy("point").orderBy(F.desc("score"))
    found = (rows.select("embedding").mapInArrow(compare, "point int, score double, embedding array<double>")
             .withColumn("n", F.row_number().over(first)).where(F.col("n") <= k).orderBy("point", "n").select("embedding").toPandas())
    return np.stack(found["embedding"]).reshape(len(points), -1, points.shape[1])


def reach_for_recall(
    graph: CentroidGraph, points: np.ndarray, closest: np.ndarray, recall: float, searched: int, copies: int, copy_ratio: float,
) -> tuple[int, float]:
    """Which lists queries must read to find the share ``recall`` of their neighbours: at most how many, and
    how many times as far away as the nearest list.

    ``closest`` has the true neighbours of each of ``points``. The share found must be above
    ``recall`` by two standard errors, so that it holds for other queries too.
    """
    stored, chosen = graph.lists(closest.reshape(-1, closest.shape[2]), copies, copy_ratio)
    stored = np.where(chosen, stored, -1).reshape(*closest.shape[:2], -1)

    def enough(found: np.ndarray) -> bool:
        shares = found.mean(axis=1)
        return shares.mean() - 2 * shares.std() / np.sqrt(len(shares)) >= recall

    while searched < len(graph.centroids):
        read = graph.nearest(points, searched)[0]
        if enough(np.stack([np.isin(lists, own).any(axis=1) for lists, own in zip(stored, read)])):
            break
        searched += -(-searched // 4)
    # With a limit on the distance, some queries may read more lists than all would need without it.
    searched = min(2 * searched, len(graph.centroids))
    read, far = graph.nearest(points, searched)
    ratios = _times_nearest(far)
    # The limit from which on each neighbour is found.
    needed = np.stack([np.where((lists[:, :, None] == own).any(axis=1), ratio, np.inf).min(axis=1)
                       for lists, own, ratio in zip(stored, read, ratios)])
    limits = np.unique(needed[np.isfinite(needed)])
    least = bisect_left(limits, True, key=lambda limit: enough(needed <= limit))
    return searched, float(limits[least]) if least < len(limits) else np.inf


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, list_size: int = 500, sample_size: int = 50_000,
    copies: int = 4, copy_ratio: float = 1.1, searched: int = 40, recall: float = 0.95, trials: int = 250,
) -> DataFrame:
    """The ``k`` nearest other rows, by cosine, of the rows of ``vectors`` for which ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties by smaller id. Rows without an id or with a vector that is
    not :func:`usable`, or not of the usual length, take no part.

    A list holds about ``list_size`` vectors and a vector is in up to ``copies`` lists, those at
    most ``copy_ratio`` times as far as the nearest. Up to ``searched`` lists, a query reads them all.
    Among more, it reads those within a limit of distance that about ``trials`` queries, compared with
    all vectors, need to find the share ``recall`` of their neighbours. The centroids are fitted on at most about ``sample_size`` vectors; all are
    indexed. Equal vectors are one entry with its smallest ids, which is all a result can
    show of them, and a list that is still too long is searched in parts.
    """
    spark = vectors.sparkSession
    require_checkpoint_dir(spark)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", queries.alias("asked"))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == sizes["size"])
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    entries = (rows.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
               .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).checkpoint())
    asked = rows.where("asked").select(F.col("vec_id").alias("query_id"), "embedding")
    questions = asked.select("embedding").distinct().join(entries, "embedding").select("embedding", F.col("ids")[0].alias("key"))

    total = entries.count()
    sample = entries.select("embedding").sample(min(1.0, sample_size / total), seed=7).toPandas()
    lists = max(1, min(-(-total // list_size), len(sample) // 8))
    graph = CentroidGraph.build(balanced_centroids(_unit(np.stack(sample["embedding"])), lists)) if len(sample) else \
        CentroidGraph(np.zeros((1, sizes["size"])), np.zeros((1, 1), int))
    shared = spark.sparkContext.broadcast(graph)

    reach = searched, np.inf
    if len(graph.centroids) > searched:
        trial = questions.orderBy(F.xxhash64("key")).limit(trials).select("embedding").toPandas()["embedding"]
        if len(trial):
            points = _unit(np.stack(trial))
            closest = _closest(entries, points, k + 1)[:, 1:]  # the first is the vector itself
            reach = reach_for_recall(graph, points, closest, recall, searched, copies, copy_ratio)

    def assign(width: int, ratio: float):
        rows = min(2000, 1 + 50_000 // width)  # bounds what one batch becomes
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, rows):
                    part = batch.slice(at, rows)
                    found, chosen = shared.value.lists(_unit(_vectors(part.column(0))), width, ratio)
                    at_row, at_column = np.nonzero(chosen)
                    taken = part.take(pa.array(at_row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[at_row, at_column], pa.int32()), *taken.columns], ["list", *taken.schema.names])
        return run

    kind = rows.schema["embedding"].dataType.simpleString()
    postings = entries.mapInArrow(assign(copies, copy_ratio), f"list int, embedding {kind}, ids array<long>").checkpoint()
    parts = postings.groupBy("list").count().select("list", F.ceil(F.col("count") / (8 * list_size)).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # one row per list, and lists are bounded by the sample
    postings = postings.join(parts, "list").select(
        "list", F.pmod(F.xxhash64("embedding"), "parts").cast("int").alias("part"), "embedding", "ids")
    wanted = questions.mapInArrow(assign(*reach), f"list int, embedding {kind}, key long")
    wanted = wanted.join(parts, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "embedding", "key")

    def compare(questions: pa.Table, stored: pa.Table) -> pa.Table:
        out: dict[str, list] = {"key": [], "vec_id": [], "score": []}
        if len(questions) and len(stored):
            raw = _vectors(stored.column("embedding"))
            there, ids = _unit(raw), stored.column("ids").to_pylist()
            first = np.array([i[0] for i in ids])
            for at in range(0, len(questions), 500):
                part = questions.slice(at, 500)
                own = _unit(_vectors(part.column("embedding")))
                scores = own @ there.T
                for key, vector, row in zip(part.column("key").to_pylist(), own, scores):
                    floor = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -np.inf
                    best = np.flatnonzero(row >= floor - 1e-12)
                    exact = (there[best] * vector).sum(axis=1)
                    order = np.lexsort((first[best], -exact))[:k + 1]
                    for b, score in zip(best[order], exact[order]):
                        out["key"] += [key] * len(ids[b])
                        out["vec_id"] += ids[b]
                        out["score"] += [min(1.0, float(score))] * len(ids[b])
        return pa.table(out, schema=pa.schema([("key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    met = wanted.groupBy("list", "part").cogroup(postings.groupBy("list", "part")).applyInArrow(compare, "key long, vec_id long, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    top = met.groupBy("key", "vec_id").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    answers = top.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    # Equal queries share an answer; each leaves itself out of it.
    per_query = asked.join(questions.join(answers, "key"), "embedding").select(
        "query_id", F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k).alias("found"))
    return per_query.select("query_id", F.posexplode("found").alias("n", "f")).select(
        "query_id", (F.col("n") + 1).alias("rank"), "f.vec_id", "f.score")


def embedding_neighbours(spark: SparkSession, base: str, every: int = 50) -> DataFrame:
    """The five nearest neighbours in ``embeddings`` of the rows whose id is a multiple of ``every``."""
    vectors = spark.read.parquet(f"{base.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % every == 0)
