"""Licences that texts name or grant, found by ordered signature rules in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.documents import read_documents
from ledgerline.llm.expressions import given, matches, running
from ledgerline.llm.license_rules import license_rules

# Everything but ASCII digits and letters and characters beyond ASCII parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# No rule matches a text without any of these.
GATE = "licen[cs]e|permi|creative commons|cc by|cc0|spdx|rights reserved|gpl|gfdl|public domain|redistribut|advertising|endorse|may not be|confidential| mit "


def normalized_words(text: Column) -> Column:
    """The lower-case words of ``text``, each between two single spaces; one space if there are none."""
    words = F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), BETWEEN_WORDS, " ")
    return words


def _word_count(words: Column) -> Column:
    """Words that end in the normalised ``words``: its spaces, but for a leading one."""
    return (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))).cast("long")


def find_licenses(words: Column) -> Column:
    """Detections in ``words`` (from :func:`normalized_words`): an array of (start, end, label, weight).

    ``start`` and ``end`` are character positions in ``words``. Only rules whose keyword
    occurs are tried. A detection inside a wider one is dropped, and of detections of the
    same place the one whose rule comes first stays, so "GPL 2.0 or later" does not also
    count as "GPL".
    """
    rules = F.from_json(F.lit(_rules_as_json()), "array<struct<rank: int, label: string, keyword: string, pattern: string, weight: double>>")
    tried = F.filter(rules, lambda r: F.contains(words, r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(matches(words, r["pattern"], 0), lambda m: F.struct(
        m["start"].alias("start"), (-m["end"]).alias("before"), r["rank"].alias("rank"), r["label"].alias("label"),
        r["weight"].alias("weight")))))

    def widest(sorted_found: Column) -> Column:
        ends = F.transform(sorted_found, lambda d: -d["before"])
        return given(running(ends, lambda a, b: F.greatest(a, b)), lambda reached: F.filter(
            sorted_found, lambda d, i: (i == 0) | (-d["before"] > F.element_at(reached, F.greatest(i, F.lit(1))))))

    kept = F.transform(given(F.array_sort(found), widest), lambda d: F.struct(
        d["start"].alias("start"), (-d["before"]).alias("end"), d["label"].alias("label"), d["weight"].alias("weight")))
    return F.when(words.rlike(GATE), kept).otherwise(
        F.array().cast("array<struct<start: bigint, end: bigint, label: string, weight: double>>"))


def _rules_as_json() -> str:
    import json

    return json.dumps([{"rank": k, "label": r.label, "keyword": r.keyword, "pattern": f"(?<= ){r.pattern}(?= )", "weight": r.weight}
                       for k, r in enumerate(license_rules())])


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and detections of every row of the ``documents`` under ``base``.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and ``last_word`` are the
    smallest and largest word number at which one starts (missing if there are none).
    ``labels`` adds what the rules find, and ``score`` is the weight of the surest detection
    (at least 0.5 if a phrase occurs). A missing text has no words.
    """
    words = F.col("words")
    docs = read_documents(spark, base).select("doc_id", normalized_words(F.col("text")).alias("words"))
    counted = docs.withColumn("n_words", _word_count(words) - 1).withColumn("found", find_licenses(words))

    def place(phrase: str, last: bool) -> Column:
        around = F.lit(f" {phrase} ")
        # Spaces before the first occurrence, or after the last, are words.
        if last:
            at = F.col("n_words") - _word_count(F.substring_index(words, f" {phrase} ", -1)) - len(phrase.split())
        else:
            at = _word_count(F.substring_index(words, f" {phrase} ", 1))
        return F.when(F.contains(words, around), at)

    any_phrase = F.lit(f" (?:{'|'.join(PHRASES)})(?= )")
    base_labels = F.array_sort(F.filter(F.array(*[
        F.when(F.contains(words, F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PHRASES.items()]), lambda x: x.isNotNull()))
    labels = F.array_sort(F.array_union(base_labels, F.transform("found", lambda d: d["label"])))
    return counted.select(
        "doc_id", "n_words", F.regexp_count(words, any_phrase).cast("long").alias("n_base"),
        F.least(*[place(p, last=False) for p in PHRASES]).alias("first_word"),
        F.greatest(*[place(p, last=True) for p in PHRASES]).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.greatest(F.when(F.size(base_labels) > 0, 0.5).otherwise(0.0),
                   F.coalesce(F.array_max(F.transform("found", lambda d: d["weight"])), F.lit(0.0))).alias("score"))
