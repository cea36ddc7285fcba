"""Document fingerprints (SimHash), their likeness, and search within a Hamming radius.

Every term of a text, a pair of neighbouring words, votes with its number of occurrences for
or against each of 64 bits, by the bits of its hash. Texts that share most terms get
fingerprints that differ in few bits. Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.documents import read_documents, texts_by_id
from ledgerline.llm.expressions import given
from ledgerline.session import require_checkpoint_dir

BITS = 64
# Two counters share one long, so 32 sums count the votes for 64 bits.
PAIR_OF_COUNTERS = (1 << 32) | 1


def term_hashes(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words of ``text``; of the one word, if there is only one."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pairs = given(words, lambda ws: F.transform(
        F.slice(ws, 1, F.greatest(F.size(ws) - 1, F.least(F.size(ws), F.lit(1)))),
        lambda word, i: F.xxhash64(word, F.get(ws, i + 1))))
    return pairs


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (long) of each row, from the column ``text``.

    ``keys`` must tell all rows apart. An empty text has the fingerprint 0. The votes of a
    text are added up where its words are, before any shuffle.
    """
    terms = texts.select(*keys, F.explode_outer(term_hashes(F.col(text))).alias("_term"))
    sums = [F.coalesce(F.sum(F.shiftrightunsigned("_term", k).bitwiseAND(F.lit(PAIR_OF_COUNTERS))), F.lit(0)).alias(f"_v{k}")
            for k in range(BITS // 2)]
    voted = terms.groupBy(*keys).agg(F.count("_term").alias("_n"), *sums)

    def bit(k: int) -> Column:
        votes = F.col(f"_v{k % 32}")
        votes = F.shiftrightunsigned(votes, 32) if k >= 32 else votes.bitwiseAND(F.lit((1 << 32) - 1))
        return F.when(votes * 2 > F.col("_n"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))

    return voted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a ``fingerprint`` in ``queries`` and one in ``prints`` at most ``radius`` bits apart.

    Returns ``fingerprint`` and ``near``, each pair once; equal values count as a pair. Both
    inputs hold each value once. The bits are cut into ``radius + 3`` blocks. Two near values
    agree in at least three of them, so each table, one for every choice of three blocks,
    brings together the values that agree there: about half of all bits, which keeps chance
    meetings rare in very large collections.
    """
    blocks = radius + 3
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen) for chosen in combinations(range(blocks), 3)]
    keep = F.lit(np.array(masks, np.uint64).view(np.int64))

    def tables(values: DataFrame, name: str) -> DataFrame:
        value = F.col("fingerprint")
        keys = F.transform(keep, lambda mask, t: F.struct(t.alias("table"), value.bitwiseAND(mask).alias("key")))
        return values.select("fingerprint", F.explode(keys).alias("k")).select(value.alias(name), "k.table", "k.key")

    met = tables(queries, "fingerprint").join(tables(prints, "near"), ["table", "key"])
    return met.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near"))) <= radius).select("fingerprint", "near").distinct()


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) in descending order of id, each with the text that follows.

    Adds ``bucket`` and ``place``, which number the rows, ``next_text``, and ``extra``. After the
    last document comes the first. Rows that repeat an id follow one another, ordered by a
    hash of their text. Ids are cut into ranges at ids that occur, so the one row that a range
    needs from its neighbour is known beforehand: it is sent to both, the second time as an
    ``extra`` row at the end. Texts are shuffled once and no task sees more than a range.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 100 * ranges).alias("cuts"),
                    F.max("doc_id").alias("last")).first()
    ends = sorted({*(cuts["cuts"] or []), cuts["last"]} - {None}) or [0]
    table = F.lit(np.array(ends, np.int64))
    # Binary search for the number of range ends below the id.
    steps = [1 << k for k in reversed(range(len(ends).bit_length()))]
    own = F.aggregate(F.lit(np.array(steps, np.int32)), F.lit(0), lambda low, step: F.when(
        F.coalesce(F.get(table, low + step - 1) < F.col("doc_id"), F.lit(False)), low + step).otherwise(low))
    placed = docs.withColumn("bucket", own)
    both = F.array(F.struct("bucket", F.lit(False).alias("extra")),
                   F.struct(((F.col("bucket") + 1) % len(ends)).alias("bucket"), F.lit(True).alias("extra")))
    is_end = F.get(table, F.col("bucket")) == F.col("doc_id")
    sent = placed.withColumn("_to", F.explode(F.when(is_end, both).otherwise(F.slice(both, 1, 1))))
    order = Window.partitionBy("bucket").orderBy("extra", F.desc("doc_id"), F.xxhash64("text"))
    return sent.select("_to.bucket", "_to.extra", "doc_id", "text").select(
        "*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how near they and the next document are.

    In the edited copy the last third of the characters is replaced by as many from the start
    of the next document, in descending order of id, or all of them if it has fewer. Rows
    without ``doc_id`` are left out; a missing text counts as empty.
    """
    texts = with_next_text(texts_by_id(docs))
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.when(~F.col("extra"), F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)))
    rows = texts.select("bucket", "place", "extra", "doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    versions = rows.select("bucket", "place", "extra", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.explode(
        F.array(*[F.struct(F.lit(changed).alias("is_edited"), F.col(c).alias("text")) for c, changed in (("text", False), ("edited", True))])).alias("v"))
    keys = ["bucket", "place", "extra", "doc_id", "n_chars", "edited_sha256"]
    prints = fingerprints(versions.select(*keys, "v.is_edited", "v.text"), [*keys, "is_edited"], "text")
    paired = prints.groupBy(*keys).agg(F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
                                       F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    following = F.lead("fingerprint").over(Window.partitionBy("bucket").orderBy("place"))
    return paired.withColumn("next", following).where(~F.col("extra")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, base: str, search_every: int = 50) -> DataFrame:
    """Fingerprints of the ``documents`` under ``base``, in hexadecimal, as :func:`edited_fingerprints`.

    For documents whose id is a multiple of ``search_every``, ``n_near`` is the number of all
    documents, itself included, whose fingerprint is at most three bits away.
    """
    require_checkpoint_dir(spark)
    prints = edited_fingerprints(read_documents(spark, base)).checkpoint()
    asked = F.col("doc_id") % search_every == 0
    values = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), F.max(asked).alias("asked"))
    counts = values.select(F.col("fingerprint").alias("near"), "n")
    pairs = near_fingerprints(values.where("asked").select("fingerprint"), values.select("fingerprint"))
    found = pairs.join(counts, "near").groupBy("fingerprint").agg(F.sum("n").alias("n_near"))
    searched = prints.join(found, "fingerprint", "left")
    in_hex = {c: F.lower(F.lpad(F.hex(c), BITS // 4, "0")) for c in ("fingerprint", "edited_fingerprint")}
    return searched.withColumn("n_near", F.when(asked, F.col("n_near"))).withColumns(in_hex).select(*prints.columns, "n_near")
