"""Packing documents into training sequences of a fixed length, with as little padding as possible.

The method is bulk-synchronous best fit. Pieces and gaps are kept sorted by size; in every
round each unplaced piece takes the smallest gap that holds it, pieces that want the same gap
are told apart by rank, and the gaps shrink before the next round. Pieces of one length are
interchangeable, and so are equal gaps, so a round works on (size, first rank, how many)
ranges: there are at most as many sizes as a sequence has tokens, however large the corpus.
The pieces themselves are counted, ranked and given their places by Spark.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.documents import map_columns, read_documents, texts_by_id, tokenizer_path
from ledgerline.llm.tokens import tokenizer_encoder
from ledgerline.session import require_checkpoint_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN_SCHEMA = "length long, from_rank long, to_rank long, from_sequence long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Cuts the token ids of each document, ended by ``end_id``, into pieces of ``capacity`` tokens.

    Only documents longer than that are cut; what is left over is the first piece. A missing
    text is a document of the end token alone. Rows without ``doc_id`` are left out.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
        encoder = tokenizer_encoder(tokenizer)
        for at in range(0, len(columns["doc_id"]), 2000):
            for doc_id, ids in zip(columns["doc_id"][at:at + 2000], encoder.encode(columns["text"][at:at + 2000])):
                ids += end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    for name, value in zip(out, (doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))):
                        out[name].append(value)
        return out

    return map_columns(texts_by_id(docs), cut, PIECE_SCHEMA)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length; rows as in ``PLAN_SCHEMA``.

    A row says: the pieces of ``length`` ranked from ``from_rank`` up to ``to_rank`` go, in
    order, into the sequences from ``from_sequence`` on, each at ``offset``.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # size -> (first sequence, how many)
    sizes: list[int] = []  # of the gaps there are, ascending
    sequences = 0

    def add_gaps(size: int, first: int, n: int) -> None:
        if size and not gaps[size]:
            insort(sizes, size)
        if size:
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            k = bisect_left(sizes, length)
            if k == len(sizes):
                size, first, n = capacity, sequences, total - placed
                # Sequences opened now take as many pieces of this length as fit before new ones are opened.
                n = -(-n // (capacity // length))
                sequences += n
            else:
                size = sizes[k]
                first, n = gaps[size].popleft()
                if not gaps[size]:
                    sizes.pop(k)
            used = min(n, total - placed)
            plan.append((length, placed, placed + used, first, capacity - size))
            if used < n:
                add_gaps(size, first + used, n - used)
            add_gaps(size - length, first, used)
            placed += used
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, ...).

    ``pieces`` is read more than once, so pass a stored table. Pieces of one length are
    numbered within blocks, which are offset by the sizes of the blocks before them: a length
    that a third of all pieces share is still numbered by many tasks.
    """
    spark = pieces.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    sizes = blocked.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), PLAN_SCHEMA)
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    in_block = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = (blocked.withColumn("_k", F.row_number().over(in_block)).join(bases, ["length", "_block"])
              .withColumn("_rank", F.col("_base") + F.col("_k") - 1))
    return (ranked.join(F.broadcast(plan), "length")
            .where((F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank")))
            .withColumn("sequence_id", F.col("from_sequence") + F.col("_rank") - F.col("from_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Packs ``docs`` into sequences of at most ``capacity`` tokens; one row per piece, without the text."""
    require_checkpoint_dir(docs.sparkSession)
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end_id).checkpoint(), capacity)


def packed_sequences(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Packs the ``documents`` under ``base`` into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, base), tokenizer or tokenizer_path("byte_bpe_50k.json"))
