"""Removal of passages that an earlier document already has.

A passage is a number of consecutive words, 50 say. Copies are found by a full-text index:

1. Every window of 50 words is named by its *anchor*, the smallest hash of ten words in a row
   within it. Equal windows have equal anchors, so only anchors that several documents share
   matter, and most text is done with after this step.
2. The stretches of text around shared anchors go to the shard of their anchor, equal
   stretches once, with the smallest document they occur in.
3. Each shard builds a compressed index of its stretches and looks up every window by backward
   search. Symbols are hashes of half a window, so two steps reach the threshold. The matching
   interval gives the smallest document that has the window.
4. An anchor with very many different stretches, as of a footer that follows other words in each
   document, would fill its shard. Its windows are compared one by one instead, by both halves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.documents import map_columns, read_documents, stored, texts_by_id
from ledgerline.llm.fm_index import FmIndex

ANCHOR_WORDS = 10
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring values of ``words`` (word hashes)."""
    n = len(words)
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(np.full(n, BASE)))])
        mixed = (sums[length:] - sums[:-length]) * np.cumprod(np.full(n - length + 1, INVERSE))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * BASE
        return mixed ^ (mixed >> np.uint64(29))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring ``values``."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def split_words(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return text.encode().split()


def _stretches(text: str, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Word hashes, and for each run of windows with one anchor: the anchor, the first window, how many."""
    words = split_words(text)
    if len(words) < window:
        return None
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    anchors = _smallest(_run_hashes(hashes, ANCHOR_WORDS), window - ANCHOR_WORDS + 1)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
    return hashes, anchors[first].view(np.int64), first, np.diff([*first, len(anchors)])


def text_keys(texts: DataFrame) -> DataFrame:
    """``texts`` with ``text_key``, which with ``doc_id`` names a text even where ids repeat."""
    return texts.withColumn("text_key", F.xxhash64("text"))


def repeated_windows(texts: DataFrame, window: int = 50, shards: int | None = None, most_stretches: int = 1000) -> DataFrame:
    """Windows of ``texts`` (``doc_id``, ``text``) that also start in a document with a smaller id.

    Returns ``doc_id``, ``text_key`` (from :func:`text_keys`) and ``ranges``: (first window, how many), windows
    numbered by their first word. Different texts with one id are told apart by their key; neither is the earlier.
    An anchor with more than ``most_stretches`` different stretches is not indexed as a whole.
    """
    spark, texts = texts.sparkSession, text_keys(texts)
    shards = shards or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    half = window // 2

    def anchors(columns: dict[str, list]) -> dict[str, list]:
        ids, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for doc_id, text in zip(columns["doc_id"], columns["text"]):
            if stretches := _stretches(text, window):
                found.append(np.unique(stretches[1]))
                ids.append(np.full(len(found[-1]), doc_id))
        return {"doc_id": np.concatenate(ids), "anchor": np.concatenate(found)}

    named = stored(map_columns(texts.select("doc_id", "text"), anchors, "doc_id long, anchor long"))
    shared = named.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    wanted = named.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))

    def cut(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"anchor": [], "stretch": [], "doc_id": [], "text_key": [], "first": [], "symbols": []}
        for doc_id, text_key, text, shared_anchors in zip(*(columns[c] for c in ("doc_id", "text_key", "text", "anchors"))):
            if not (stretches := _stretches(text, window)):
                continue  # a short text beside a long one with the same id
            hashes, anchor, first, count = stretches
            symbols = _run_hashes(hashes, half) | np.uint64(1)  # never 0, which parts stretches
            for k in np.flatnonzero(np.isin(anchor, shared_anchors)):
                part = symbols[first[k]:first[k] + count[k] + window - half].tobytes()
                out["anchor"].append(anchor[k])
                out["stretch"].append(xxhash.xxh3_64_intdigest(part) - (1 << 63))
                out["doc_id"].append(doc_id)
                out["text_key"].append(text_key)
                out["first"].append(first[k])
                out["symbols"].append(part)
        return out

    pieces = stored(map_columns(texts.join(wanted, "doc_id"), cut,
                                 "anchor long, stretch long, doc_id long, text_key long, first int, symbols binary"))
    crowded = stored(pieces.select("anchor", "stretch").distinct().groupBy("anchor").count()
                     .where(F.col("count") > most_stretches).select("anchor"))

    def different(how: str) -> DataFrame:
        return pieces.join(crowded, "anchor", how).groupBy("anchor", "stretch").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.first("symbols").alias("symbols"))

    def look_up(table: pa.Table) -> pa.Table:
        owners = table.column("doc_id").to_numpy()
        parts = [np.frombuffer(s, np.uint64) for s in table.column("symbols").to_pylist()]
        sizes = np.array([len(p) for p in parts])
        # Symbols half a window apart follow one another in the index: a window is two in a row.
        step = window - half
        pairs = np.concatenate([np.stack([p[:-step], p[step:]], axis=1) for p in parts])
        text = np.concatenate([_by_phase(p, step) for p in parts])
        index = FmIndex(text, np.repeat(owners, sizes + step), depth=2)
        low, high = index.search(pairs)
        source = np.where(high > low, index.smallest_owner[low], np.iinfo(np.int64).max)
        out: dict[str, list] = {"stretch": table.column("stretch"), "sources": []}
        ends = np.cumsum(sizes - step)
        for a, b in zip(ends - (sizes - step), ends):
            own = source[a:b]
            at = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1])
            out["sources"].append([{"at": int(i), "n": int(n), "doc_id": int(own[i])} for i, n in zip(at, np.diff([*at, b - a]))])
        return pa.table(out, schema=pa.schema([("stretch", pa.int64()), ("sources", pa.list_(pa.struct(
            [("at", pa.int32()), ("n", pa.int32()), ("doc_id", pa.int64())])))]))

    indexed = different("left_anti").drop("last").withColumn("shard", F.pmod("anchor", F.lit(shards)))
    known = indexed.groupBy("shard").applyInArrow(look_up, "stretch long, sources array<struct<at: int, n: int, doc_id: long>>")
    known = known.unionByName(_compared_windows(different("left_semi"), window - half))
    hits = pieces.select("doc_id", "text_key", "first", "stretch").join(known, "stretch").select("doc_id", "text_key", F.transform(
        F.filter("sources", lambda s: s["doc_id"] < F.col("doc_id")),
        lambda s: F.struct((F.col("first") + s["at"]).alias("first"), s["n"].alias("n"))).alias("ranges"))
    return hits.where(F.size("ranges") > 0).groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def _compared_windows(stretches: DataFrame, step: int) -> DataFrame:
    """For each of ``stretches``, its windows that several documents have, with the smallest of those."""
    def windows(columns: dict[str, list]) -> dict[str, list]:
        parts = [np.frombuffer(s, np.int64) for s in columns["symbols"]]
        counts = [len(p) - step for p in parts]
        return {**{name: np.repeat(np.array(columns[name], np.int64), counts) for name in ("stretch", "doc_id", "last")},
                "at": np.concatenate([np.arange(n) for n in counts]),
                "head": np.concatenate([p[:-step] for p in parts]), "tail": np.concatenate([p[step:] for p in parts])}

    single = map_columns(stretches.select("stretch", "doc_id", "last", "symbols"), windows,
                         "stretch long, doc_id long, last long, at int, head long, tail long")
    shared = single.groupBy("head", "tail").agg(F.min("doc_id").alias("doc_id"), F.max("last").alias("last")).where("doc_id < last")
    return single.select("stretch", "at", "head", "tail").join(shared, ["head", "tail"]).groupBy("stretch").agg(
        F.collect_list(F.struct("at", F.lit(1).alias("n"), "doc_id")).alias("sources"))


def _by_phase(symbols: np.ndarray, step: int) -> np.ndarray:
    """``symbols`` reordered so that those ``step`` apart are neighbours, with a 0 after each of the ``step`` chains."""
    rows = -(-len(symbols) // step) + 1
    grid = np.zeros(rows * step, np.uint64)
    grid[:len(symbols)] = symbols
    inside = np.zeros(rows * step, bool)
    inside[:len(symbols) + step] = True
    return grid.reshape(rows, step).T[inside.reshape(rows, step).T]


def _kept(text: str, ranges: list[dict] | None, window: int) -> tuple[list[bytes], np.ndarray]:
    """The words of ``text``, and which of them no window in ``ranges`` covers."""
    words = split_words(text)
    change = np.zeros(len(words) + 1, np.int64)
    for r in ranges or []:
        change[r["first"]] += 1
        change[r["first"] + r["n"] + window - 1] -= 1
    return words, np.cumsum(change[:-1]) == 0


def document_passages(spark: SparkSession, base: str, window: int = 50) -> DataFrame:
    """Per document under ``base``: its words, how many go as repeated passages, and a digest of the rest.

    Windows are judged on the texts as they are. A missing text has no words; rows without an id are left out.
    """
    texts = texts_by_id(read_documents(spark, base))

    def digest(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": columns["doc_id"], "n_words": [], "n_removed": [], "kept_sha256": []}
        for text, ranges in zip(columns["text"], columns["ranges"]):
            words, keep = _kept(text, ranges, window)
            rest = words if keep.all() else [w for w, k in zip(words, keep) if k]
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(rest))
            out["kept_sha256"].append(hashlib.sha256(b" ".join(rest)).hexdigest())
        return out

    return map_columns(text_keys(texts).join(repeated_windows(texts, window), ["doc_id", "text_key"], "left"), digest,
                       "doc_id long, n_words long, n_removed long, kept_sha256 string")


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs``, all columns, with ``text`` cut down to the words outside repeated passages.

    Text without a repeated passage stays as it is, white space included; elsewhere the white
    space before a removed word goes with it. Rows without an id stay as they are.
    """
    names, whole = docs.columns, F.struct(*[docs[name] for name in docs.columns]).alias("row")
    # Within a struct, no column of the documents can clash with those of the ranges.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), whole)
    joined = (keyed.join(repeated_windows(texts_by_id(docs), window), ["doc_id", "text_key"], "left")
              .select("row", "ranges"))
    at = names.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            texts = [_without(text, r, window) if r else text for text, r in zip(columns[at].to_pylist(), batch.column(1).to_pylist())]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(clean, docs.schema)


def _without(text: str, ranges: list[dict], window: int) -> str:
    import re

    _, keep = _kept(text, ranges, window)
    pieces = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+", text)
    return "".join([piece for piece, k in zip(pieces, keep) if k]).lstrip(" \t\n\x0b\x0c\r")
