"""Secrets in texts: known forms by pattern, and random strings by character models.

Two Markov models over characters, one of random strings and one of ordinary identifiers, are
trained from labelled samples. A long token is taken for a secret when the log-likelihood
ratio of the two, per character, is above a threshold. Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.documents import read_documents
from ledgerline.llm.expressions import given, matches

# Known forms, in the order in which equal starts are listed: name, pattern, group that holds
# the secret, least length of that group. An assigned value is measured after it is matched: a
# short one still uses up its text.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# The same forms with their least length, and the secret set apart from the name it is assigned to.
NAMED = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{6,}"""
UNNAMED = r"AKIA[A-Z0-9]{16,}|[0-9a-f]{24,}"
# What the models judge: long tokens outside the known forms. Where a known form comes first it
# is matched instead, and leaves the group empty.
TOKEN = rf"(?:{NAMED}|{UNNAMED})[A-Za-z0-9+/_=-]*|([A-Za-z0-9+/_=-]{{16,}})"
TOKEN_GROUP = 2
RANDOM = "random"
MASK = "[SECRET]"
WORD = r"[A-Za-z0-9_]{2,}"
FIRST_CODE, CODES = 43, 80  # '+' to 'z'
# Of made-up keys of 20 characters, 19 in 20 are above it even in small letters only, and nearly all others;
# paths and names joined from words stay below 0.5, and most names in real code below 1.5.
THRESHOLD = 2.0


def _pair_codes(token: Column) -> Column:
    """For each two neighbouring characters of ``token``, their place in a table of ``CODES`` squared."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST_CODE)
    codes = F.filter(codes, lambda c: (c >= 0) & (c < CODES))
    return F.zip_with(F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))),
                      F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda a, b: a * CODES + b)


def _at_least(length: int, field: str | None = None) -> Callable[[Column], Column]:
    return lambda value: F.length(value[field] if field else value) >= length


def train_random_model(samples: DataFrame, prior: float = 20.0) -> list[float]:
    """Log-likelihood ratios of neighbouring characters, from ``samples``: ``token`` and ``random`` (boolean).

    After each character, both models start from ``prior`` characters distributed as in all
    samples of the kind, and those from an even distribution. Missing values are ignored.
    """
    pairs = (samples.where("token is not null and random is not null")
             .select("random", F.explode(_pair_codes(F.col("token"))).alias("pair")).groupBy("random", "pair").count())
    counts = {True: [0] * CODES ** 2, False: [0] * CODES ** 2}
    for row in pairs.collect():  # at most two counts for each pair of characters
        counts[row["random"]][row["pair"]] = row["count"]

    def log_shares(table: list[int]) -> list[float]:
        after = [sum(table[a * CODES:(a + 1) * CODES]) for a in range(CODES)]
        single = [(sum(table[b::CODES]) + 1) / (sum(table) + CODES) for b in range(CODES)]
        return [math.log((n + prior * single[i % CODES]) / (after[i // CODES] + prior)) for i, n in enumerate(table)]

    return [a - b for a, b in zip(log_shares(counts[True]), log_shares(counts[False]))]


def _as_in_code(word: Column, place: Column) -> Column:
    """``word`` as part of a path, a name or a setting, by turns."""
    turn = F.when
    for k, mark in enumerate("/-_="):
        turn = turn(place % 8 == k, F.concat(F.lit(mark), word, F.lit(mark))).when
    return turn(place % 8 == 4, F.concat(word, F.initcap(word))).when(
        place % 8 == 5, F.concat(F.upper(word), F.lit("_"), F.upper(word))).otherwise(word)


def sample_tokens(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Labelled samples from ``docs``. Values of the known forms are random, other words and numbers are not.

    Few texts hold secrets, and those of one form only, so a digest of each text, written in
    letters of both cases, of one case, and without digits, is a random sample too. As few texts
    hold code, words are also written the way names, paths and settings join them.
    Of more than ``max_documents`` rows about that many are used, picked by a hash of their text.
    """
    share = min(1.0, max_documents / max(docs.count(), 1))
    texts = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    known = [F.filter(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), _at_least(least))
             for _, pattern, group, least in FORMS]
    digest = F.rtrim(F.base64(F.unhex(F.sha2("text", 256))), F.lit("="))
    made = F.array(digest, F.lower(digest), F.upper(digest), F.regexp_replace(digest, "[^A-Za-z]", ""))
    rest = reduce(lambda text, form: F.regexp_replace(text, form[1], " "), FORMS, F.col("text"))
    ordinary = F.transform(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)), _as_in_code)
    return texts.select(F.explode(F.array(
        F.struct(F.lit(True).alias("random"), F.concat(*known, made).alias("tokens")),
        F.struct(F.lit(False).alias("random"), ordinary.alias("tokens")),
    )).alias("s")).select("s.random", F.explode("s.tokens").alias("token")).distinct()


def _looks_random(token: Column, ratios: list[float], threshold: float) -> Column:
    """Whether ``token`` has letters and its mean log-likelihood ratio is above ``threshold``."""
    table = F.lit(np.array(ratios))
    ratio = given(_pair_codes(token), lambda pairs: F.aggregate(
        pairs, F.lit(0.0), lambda total, pair: total + F.element_at(table, pair + 1)) / F.greatest(F.size(pairs), F.lit(1)))
    return token.rlike("[A-Za-z]") & ~token.rlike(UNNAMED) & (ratio > threshold)


def find_secrets(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """The secrets of ``text``: an array of (start, form, end, kind), by start and then form.

    Positions are in code points, ``end`` is exclusive. Known forms are leftmost matches that
    do not overlap within a form; ``form`` is their place in ``FORMS``. Long tokens elsewhere
    that the models take for random have the kind ``random``. A missing or empty text has no
    secrets. ``ratios`` come from :func:`train_random_model`.
    """
    text = F.coalesce(text, F.lit(""))

    def spans(matches: Column, form: int, kind: str) -> Column:
        return F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(form).alias("form"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    kinds = []
    for form, (kind, pattern, group, least) in enumerate(FORMS):
        long_enough = F.filter(matches(text, F.lit(pattern), group), _at_least(least, "value"))
        kinds.append(spans(long_enough, form, kind))
    judged = F.filter(matches(text, F.lit(TOKEN), TOKEN_GROUP),
                      lambda m: (m["value"] != "") & _looks_random(m["value"], ratios, threshold))
    return F.array_sort(F.concat(*kinds, spans(judged, len(FORMS), RANDOM)))


def mask_secrets(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """``text`` with every secret replaced by ``[SECRET]``; the name a secret is assigned to stays."""
    tokens = F.zip_with(
        F.split(text, TOKEN, -1),
        F.zip_with(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), F.regexp_extract_all(text, F.lit(TOKEN), F.lit(TOKEN_GROUP)),
                   lambda match, token: F.when((token != "") & _looks_random(token, ratios, threshold), F.lit(MASK)).otherwise(match)),
        lambda piece, match: F.concat(piece, F.coalesce(match, F.lit(""))))
    judged = F.when(text.rlike(TOKEN), F.array_join(tokens, "")).otherwise(text)
    return F.regexp_replace(F.regexp_replace(judged, NAMED, f"$1{MASK}"), UNNAMED, MASK)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of the ``documents`` under ``base``: counts per known form, a digest of those, and all spans."""
    docs = read_documents(spark, base)
    found = docs.select("doc_id", find_secrets(F.col("text"), train_random_model(sample_tokens(docs))).alias("secrets"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(form: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["form"] == form)).cast("long")

    known = F.filter("secrets", lambda s: s["form"] < len(FORMS))
    return found.select("doc_id", *[of(k).alias(f"n_{form[0]}") for k, form in enumerate(FORMS)],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
