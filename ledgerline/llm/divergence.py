"""How the words of a language differ between the sources of its documents.

Every language has a vocabulary of its own, learned by a CountVectorizer that keeps all terms in
enough documents and turns each document into a sparse vector of exact counts. The vectors of
a source's documents add up to its counts, and smoothed shares of them are compared: each
source with every other one, and with the language as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.documents import map_columns, read_documents, stored

# Terms are runs of ASCII letters, lower-cased, and characters beyond ASCII; a space stands for any other byte.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BILLION = 1_000_000_000
LARGEST_INT = 2**31 - 1


def source_term_counts(docs: DataFrame, min_docs: int = 3, slice_bytes: float = 20e9) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``: how often each kept term occurs in a source's documents.

    A language keeps the terms that at least ``min_docs`` of its documents have. ``docs`` has
    ``text``, ``lang`` and ``source``, none of them NULL. A CountVectorizer holds its vocabulary
    in memory, so the terms are dealt to several by their hash, one up to ``slice_bytes`` of text
    and then more with the 0.65th power of the text, as vocabularies grow.
    """
    languages = [row[0] for row in docs.select("lang").distinct().collect()]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil((size / slice_bytes) ** 0.65))

    def split(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"part": [], "source": [], "terms": []}
        for text, lang, source in zip(columns["text"], columns["lang"], columns["source"]):
            terms = b" ".join(text.encode().translate(TERM_BYTES).split())
            for k in range(slices):
                own = terms if slices == 1 else b" ".join([term for term in terms.split() if crc32(term) % slices == k])
                if own:
                    out["part"].append(languages.index(lang) * slices + k)
                    out["source"].append(source)
                    out["terms"].append(own)
        out["terms"] = pa.array(out["terms"], pa.binary()).cast(pa.string())
        return out

    words = map_columns(docs.select("text", "lang", "source"), split, "part int, source string, terms string")
    # Stored as one text per document, which is quicker to write and read than a list.
    words = stored(words, partition_by="part").withColumn("terms", F.split("terms", " "))
    counts = [_vector_sums(words.where(F.col("part") == part).drop("part"), min_docs).withColumn("lang", F.lit(languages[part // slices]))
              for part in range(len(languages) * slices)]
    return stored(*counts) if counts else docs.select("lang", "source", F.lit("").alias("term"), F.lit(0).cast("long").alias("n"))


def _vector_sums(words: DataFrame, min_docs: int) -> DataFrame:
    """``source``, ``term`` and ``n``: the sums of the sparse vectors of the ``terms`` of each source's documents."""
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs), vocabSize=LARGEST_INT)
    model = vectorizer.fit(words)
    vocabulary = words.sparkSession.sparkContext.broadcast(pa.array(model.vocabulary, pa.string()))
    terms = max(len(vocabulary.value), 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch.column(0).dictionary_encode()
            vectors = batch.column(1)
            indices, values = vectors.field("indices"), vectors.field("values")
            row = np.repeat(sources.indices.to_numpy(), np.diff(indices.offsets.to_numpy())).astype(np.int64)
            cells, at = np.unique(row * terms + indices.flatten().to_numpy(), return_inverse=True)
            # Counts are whole numbers, far below where doubles lose them.
            sums = np.bincount(at, values.flatten().to_numpy(), len(cells)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [sources.dictionary.take(pa.array(cells // terms)), pa.array((cells % terms).astype(np.int32)), pa.array(sums)],
                ["source", "index", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), vocabulary.value.take(batch.column(1)), batch.column(2)],
                                             ["source", "term", "n"])

    sums = model.transform(words).select("source", "vector").mapInArrow(add, "source string, index int, n long")
    return sums.groupBy("source", "index").agg(F.sum("n").alias("n")).mapInArrow(name, "source string, term string, n long")


def _share(count: Column, total: Column) -> Column:
    """1 + floor(10^9 (count + 1) / total), exact for totals up to 9 * 10^15: three digits at a time."""
    left, digits = count + 1, F.lit(0).cast("long")
    for _ in range(3):
        digits = digits * 1000 + _whole(left * 1000, total)
        left = left * 1000 % total
    return digits + 1


def _whole(a: Column, b: Column) -> Column:
    """The whole part of ``a / b`` for integers, ``b`` above 0."""
    return F.call_function("div", a, b)


def _difference(p: Column, q: Column) -> Column:
    return _whole((p - q) * (p - q), q)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compares the sources within each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    A term's share in a group is 1 + floor(10^9 (count + 1) / (all counts + terms kept)), and
    shares p and q differ by floor((p - q)^2 / q). In part ``pair`` the items are the other
    sources of the language, with the differences from their shares summed over all kept terms.
    In part ``term`` they are the terms more frequent in the source than in the language, up to
    rank ``top_terms``. Ranks are by value, largest first, then by item. A missing ``text``,
    ``lang`` or ``source`` counts as ''. A language with one source has no pairs.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    counts = source_term_counts(docs, min_docs)
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("n").alias("lang_n"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    # One row per source of a language; without a kept term there is nothing to share (total 0 stays NULL).
    groups = docs.select("lang", "source").distinct().join(kept, "lang", "left").join(totals, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"), (F.col("lang_n") + F.col("kept")).alias("lang_total"),
        (F.coalesce("source_n", F.lit(0)) + F.col("kept")).alias("total"))
    groups = stored(groups.withColumn("none", _share(F.lit(0).cast("long"), F.col("total"))))
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total")))

    in_language = F.sum("n").over(Window.partitionBy("lang", "term"))
    terms = shares.withColumn("q", _share(in_language, F.col("lang_total"))).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (_pair_values(groups, shares).withColumn("rank", rank)
            .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)))


def _pair_values(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Differences summed over all kept terms, for each source and every other one of its language.

    Only terms that occur are looked at: every pair starts from the difference of two absent
    terms, times the terms kept; terms of either source then correct it, and terms of both again.
    """
    def sides(df: DataFrame, side: str, *names: str) -> DataFrame:
        return df.select("lang", *[F.col(name).alias(f"{side}_{name}") for name in ("source", "none", *names)])

    a_none, b_none, a_p, b_p = (F.col(name) for name in ("a_none", "b_none", "a_p", "b_p"))
    absent = _difference(a_none, b_none)
    alike = shares.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("terms"))

    def values(a: DataFrame, b: DataFrame, value: Column) -> DataFrame:
        return a.join(b, "lang").where("a_source <> b_source").select("lang", "a_source", "b_source", value.alias("value"))

    def both(p: Column, q: Column, no_p: Column, no_q: Column) -> Column:
        return F.sum(_difference(p, q) - _difference(p, no_q) - _difference(no_p, q) + _difference(no_p, no_q))

    # Terms of both sources, each pair of sources once, with the differences in both directions.
    common = (sides(shares, "a", "p", "term").withColumnRenamed("a_term", "term")
              .join(sides(shares, "b", "p", "term").withColumnRenamed("b_term", "term"), ["lang", "term"]).where("a_source < b_source")
              .groupBy("lang", "a_source", "b_source").agg(
                  both(a_p, b_p, a_none, b_none).alias("there"), both(b_p, a_p, b_none, a_none).alias("back")))
    common = common.select("lang", F.explode(F.array(
        F.struct("a_source", "b_source", F.col("there").alias("value")),
        F.struct(F.col("b_source").alias("a_source"), F.col("a_source").alias("b_source"), F.col("back").alias("value")))).alias("v"))
    parts = (
        values(sides(groups, "a", "kept"), sides(groups, "b"), F.coalesce(F.col("a_kept") * absent, F.lit(0)))
        .unionByName(values(sides(alike, "a", "p", "terms"), sides(groups, "b"), F.col("a_terms") * (_difference(a_p, b_none) - absent)))
        .unionByName(values(sides(groups, "a"), sides(alike, "b", "p", "terms"), F.col("b_terms") * (_difference(a_none, b_p) - absent)))
        .unionByName(common.select("lang", "v.*")))
    return parts.groupBy("lang", "a_source", "b_source").agg(F.sum("value").alias("value")).select(
        "lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"), F.col("b_source").alias("item"), "value")


def document_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """:func:`source_divergence` of the ``documents`` under ``base``."""
    return source_divergence(read_documents(spark, base))
