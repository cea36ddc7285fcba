"""Differences between sources against a count of every term in every source, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm.divergence import source_divergence, source_term_counts

BILLION = 10**9


def compared(docs: list[tuple], min_docs: int = 3, top: int = 200) -> set[tuple]:
    """The rows that ``source_divergence`` returns for (text, lang, source) rows."""
    in_docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ([value or "" for value in row] for row in docs):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        in_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    rows = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + BILLION * (count[t] + 1) // total for t in kept}

        def ranked(values: list[tuple[str, int]]) -> list[tuple[str, int, int]]:
            ordered = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            return [(item, value, k + 1) for k, (item, value) in enumerate(ordered)]

        share = {name: shares(counts[lang, name]) for name in names}
        whole = shares(sum((counts[lang, name] for name in names), Counter()))
        for name, p in share.items():
            pairs = [(other, sum((p[t] - q[t])**2 // q[t] for t in kept)) for other, q in share.items() if other != name]
            terms = [(t, (p[t] - whole[t])**2 // whole[t]) for t in kept if counts[lang, name][t] and p[t] > whole[t]]
            rows |= {(lang, name, "pair", *row) for row in ranked(pairs)}
            rows |= {(lang, name, "term", *row) for row in ranked(terms)[:top]}
    return rows


def made_documents() -> list[tuple]:
    rng = random.Random(5)
    docs = [(None, None, None), ("", "en", "a"), ("Élan élan ÉLAN don't x2y", "en", "a"), ("rare", "xx", "one"), (None, "zz", "b")]
    for _ in range(300):
        lang, source = rng.choice(["en", "de"]), rng.choice("aaabcd")
        words = [rng.choice("The tree élan漢 Wort und UND of sea".split()) + chr(97 + int(rng.expovariate(0.3 if source == "a" else 0.5)) % 26)
                 for _ in range(rng.randrange(60))]
        docs.append((" ".join(words) + rng.choice(["", ".", "\n"]), lang, source))
    return docs + docs[-40:]


@pytest.mark.parametrize("top", [200, 5])
def test_sources_compared(spark, top):
    docs = made_documents()
    table = spark.createDataFrame([(*row, 1, "clash") for row in docs], "text string, lang string, source string, n long, term string")
    rows = source_divergence(table.repartition(4), top_terms=top).collect()
    assert {tuple(row) for row in rows} == compared(docs, top=top) and len(rows) == len(set(rows))


def test_several_vectorizers_count_alike(spark):
    table = spark.createDataFrame([row for row in made_documents() if None not in row], "text string, lang string, source string")
    one, several = (source_term_counts(table, slice_bytes=size).select("lang", "source", "term", "n").collect() for size in (20e9, 8e3))
    assert sorted(one) == sorted(several)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
