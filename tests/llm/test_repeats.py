"""Runs of repeated words against a search that tries every period, on invented texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerline.llm.repeats import Run, document_runs, find_runs, last_endings, run_summary


def every_run(words: list, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing the words with themselves at every distance."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = any(all(words[k] == words[k - d] for k in range(start + d, end)) for d in range(1, period))
            if length >= max(shortest, repeats * period) and not smaller:
                found.append((start, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_words(rng: random.Random) -> list[int]:
    """Random words of a small vocabulary, with repeated phrases of several lengths, also next to and in each other."""
    vocabulary, words = rng.choice([1, 2, 3, 50]), []
    while len(words) < rng.randrange(80):
        phrase = [rng.randrange(vocabulary) for _ in range(rng.randrange(1, 6))]
        words += phrase * rng.choice([1, 1, 2, 4, 7])
    return words


@pytest.mark.parametrize("repeats,shortest", [(4, 6), (3, 5), (6, 4)])
def test_all_runs_are_found(repeats, shortest):
    rng = random.Random(repeats)
    for _ in range(2000):
        words = made_words(rng)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64), repeats, shortest)] == every_run(words, repeats, shortest)


def test_last_endings_hold_every_suffix_seen_before():
    rng = random.Random(3)
    for _ in range(200):
        words = made_words(rng)[:30]
        longest: dict[tuple[int, int], int] = {}
        for i, before, size in last_endings(words):
            longest[i, before] = max(size, longest.get((i, before), 0))
        for i in range(len(words)):
            for size in range(1, i + 2):
                suffix = words[i - size + 1:i + 1]
                ends = [e for e in range(size - 1, i) if words[e - size + 1:e + 1] == suffix]
                assert not ends or longest[i, ends[-1]] >= size


def test_long_repetition_is_one_run():
    words = np.array(list(range(7)) + [1, 2, 3] * 50_000 + [9], np.int64)
    assert find_runs(words) == [Run(7, 150_000, 3)]


def test_documents_with_odd_rows(spark):
    rows = [(1, "a b c d e f g", "x"), (2, None, "x"), (3, "", None), (4, "  no \t\n", "x"), (5, "go " * 6 + "é é é é é é on", "x"),
            (5, "go " * 6 + "é é é é é é on", "x"), (None, "ha " * 9, "x"), (7, "tick tock " * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(run_summary(document_runs(docs)).collect(), key=lambda r: r["doc_id"] or 0)
    assert [r["doc_id"] for r in found] == [None, 1, 2, 3, 4, 5, 5, 7]

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[0])[1:] == (1, 0, 9, 1, 9000, digest("0,9,1\n"), digest("ha"))
    assert tuple(found[1])[1:] == (0, None, None, None, None, digest(""), digest("a b c d e f g"))
    assert [found[k]["collapsed_sha256"] for k in (2, 3, 4)] == [digest(""), digest(""), digest("no")]
    assert tuple(found[5])[1:] == (2, 0, 6, 1, 6000, digest("0,6,1\n6,6,1\n"), digest("go é on"))
    assert found[5] == found[6]
    assert tuple(found[7])[1:6] == (1, 0, 6000, 2, 3_000_000)
    assert run_summary(document_runs(docs.limit(0))).isEmpty()
