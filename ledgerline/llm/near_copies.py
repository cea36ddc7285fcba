"""Near copies by SimHash: all pairs of fingerprints within a few bits, and the groups they form.

Fingerprints are compared in vantage-point trees. A node splits points by their Hamming
distance to a vantage point; by the triangle inequality two points within ``r`` bits can only
fall on different sides if both lie near the border. The upper levels of one tree, fitted on a
bounded sample, divide all fingerprints into shards, and a fingerprint near a border is sent to
the shards on both sides; each shard is searched by a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.documents import map_columns, read_documents, texts_by_id
from ledgerline.session import require_checkpoint_dir

SEED = 42
LEAF = 128
BLOCK_BYTES = 1 << 20

# A tree is a nested tuple (vantage point, radius, inner tree, outer tree); a shard is its number.
Tree = tuple | int


def text_fingerprint(text: str, width: int) -> int:
    """64-bit SimHash of the ``width``-word shingles of ``text``, repeats included, A-Z lower-cased.

    Words are runs of anything but ASCII white space. Fewer words than ``width`` are one
    shingle; no words give zero. A bit is set if it is set in over half of the shingles' XXH64.
    """
    votes, total = np.zeros(64, np.int64), 0
    for block in _shingle_blocks(text.encode().lower(), width):
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def _shingle_blocks(data: bytes, width: int) -> Iterator[list[int]]:
    """Hashes of all shingles, from about ``BLOCK_BYTES`` of text at a time."""
    digest, carried, at, seen = xxhash.xxh64_intdigest, [], 0, False
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and data[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        words = carried + data[at:end].split()
        at = end
        if len(words) >= width:
            # Joined by single spaces, every shingle is one slice.
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = [0, *ends[:-1].tolist()]
            yield [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())]
            seen = True
            carried = words[len(words) - width + 1:]
        else:
            carried = words
    if carried and not seen:
        yield [digest(b" ".join(carried), SEED)]


def document_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, the bits as they are) of every row that has an id."""

    def compute(columns: dict[str, list]) -> dict[str, list]:
        prints = np.array([text_fingerprint(text, width) for text in columns["text"]], np.uint64).view(np.int64)
        return {"doc_id": columns["doc_id"], "fingerprint": prints}

    return map_columns(texts_by_id(docs), compute, "doc_id long, fingerprint long")


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that halves ``points`` best; None if nothing tells them apart."""
    best = None
    for vantage in rng.choice(points, min(len(points), 5), replace=False):
        counts = np.cumsum(np.bincount(_distance(points, vantage), minlength=65))
        radius = int(np.abs(counts - len(points) / 2).argmin())
        uneven = abs(int(counts[radius]) - len(points) / 2)
        if counts[radius] < len(points) and (best is None or uneven < best[0]):
            best = (uneven, vantage, radius)
    return best and best[1:]


def fit_tree(sample: np.ndarray, shards: int, seed: int = 0) -> Tree:
    """A tree that divides ``sample`` into up to ``shards`` parts."""
    rng, made = np.random.default_rng(seed), 0

    def grow(points: np.ndarray, parts: int) -> Tree:
        nonlocal made
        split = _split(points, rng) if parts > 1 and len(points) > 1 else None
        if split is None:
            made += 1
            return made - 1
        inner = _distance(points, split[0]) <= split[1]
        return (*split, grow(points[inner], parts // 2), grow(points[~inner], parts - parts // 2))

    return grow(sample, shards)


def route(tree: Tree, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shards and the ``points`` whose surroundings of ``reach`` bits touch them."""
    if isinstance(tree, int):
        yield tree, points
        return
    vantage, radius, inner, outer = tree
    distance = _distance(points, vantage).astype(np.int64)
    yield from route(inner, points[distance - reach <= radius], reach)
    yield from route(outer, points[distance + reach > radius], reach)


def close_pairs(points: np.ndarray, radius: int, seed: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of distinct ``points`` at most ``radius`` bits apart, some more than once.

    Two such points have a point between them that is within half the radius, rounded up, of
    both, so sending each point wherever its surroundings of that size reach brings them together.
    """
    rng, reach = np.random.default_rng(seed), (radius + 1) // 2
    todo = [points]
    while todo:
        points = todo.pop()
        split = _split(points, rng) if len(points) > LEAF else None
        parts = []
        if split is not None:
            distance = _distance(points, split[0]).astype(np.int64)
            parts = [points[distance - reach <= split[1]], points[distance + reach > split[1]]]
        if parts and max(map(len, parts)) < 0.9 * len(points):
            todo += parts
            continue
        for at in range(0, len(points), 1024):  # a leaf, or points too close together to divide
            rows, columns = np.nonzero(np.bitwise_count(points[at:at + 1024, None] ^ points[None, :]) <= radius)
            later = rows + at < columns
            yield points[at + rows[later]], points[columns[later]]


def _forest(pairs: Iterator[tuple[np.ndarray, np.ndarray]], points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links each point that ``pairs`` connect to a smaller one to the smallest it reaches."""
    points = np.sort(points)
    root = np.arange(len(points))
    for a, b in pairs:
        a, b = np.searchsorted(points, a), np.searchsorted(points, b)
        while len(a):
            ra, rb = root[a], root[b]
            low, high = np.minimum(ra, rb), np.maximum(ra, rb)
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(points))
    return points[linked], points[root[linked]]


def linked_fingerprints(prints: DataFrame, radius: int, shard_size: int = 2_000, sample_size: int = 100_000) -> DataFrame:
    """Groups of distinct ``fingerprint`` values linked at ``radius`` bits or fewer: ``node``, ``root``.

    ``prints`` holds each value once and is read more than once, so pass a stored table.
    Values without a link are not in the result. ``sample_size`` bounds the values that the
    shards' borders are fitted on; it changes the work, not the result.
    """
    spark, total = prints.sparkSession, prints.count()
    # At most a tenth of the values, and never more than about ``sample_size``.
    sample = prints.select("fingerprint").sample(min(0.1, sample_size / max(total, 1)), seed=SEED).toPandas()
    tree = fit_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), -(-total // shard_size))
    reach = (radius + 1) // 2

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for shard, near in route(tree, points, reach):
                if len(near):
                    yield pa.RecordBatch.from_pydict(
                        {"shard": np.full(len(near), shard, np.int32), "fingerprint": near.view(np.int64)})

    def search(table: pa.Table) -> pa.Table:
        points = np.unique(table.column("fingerprint").to_numpy().view(np.uint64))
        a, b = _forest(close_pairs(points, radius), points)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    sent = prints.select("fingerprint").mapInArrow(send, "shard int, fingerprint long")
    return connected_components(sent.groupBy("shard").applyInArrow(search, "a long, b long"))


def near_copy_groups(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs`` with an id: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links lead to. A missing text counts as empty,
    and empty texts, whose fingerprint is zero, are linked like any others. Equal
    fingerprints are one point of the search, however many documents share them.
    """
    require_checkpoint_dir(docs.sparkSession)
    by_doc = document_fingerprints(docs, width).checkpoint()
    prints = by_doc.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = linked_fingerprints(prints, radius).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return by_doc.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among the ``documents`` under ``base``, with fingerprints in hexadecimal."""
    groups = near_copy_groups(read_documents(spark, base))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_copies(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Where several rows have that id, one of them stays. Rows without an id all stay.
    """
    kept = near_copy_groups(docs, width, radius).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return named.unionByName(docs.where(F.col("doc_id").isNull()))
