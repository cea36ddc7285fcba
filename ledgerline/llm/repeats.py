"""Runs: stretches of text that repeat the same words over and over, as in broken or generated pages.

A run has a period, the number of words after which it repeats, and cannot be extended on
either side. Runs are found word by word. The states of a suffix automaton stand for the
different word sequences of a text, and the suffixes of what has been read so far lie on one
path of its tree of links. Every new word recolours that path with its own position, as a
link-cut tree's access does; the colours found there tell where each suffix ended last. A suffix
that ended ``p`` words ago and is at least ``p`` long makes a square of period ``p``, and the
longest such suffix reaches back to the start of the run.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.documents import map_columns

RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Run(NamedTuple):
    """``length`` words from word ``start`` on, each equal to the one ``period`` words before it in the run."""

    start: int
    length: int
    period: int


class SuffixTree:
    """The states of a suffix automaton of ``words``, as a tree: each state's link leads to a shorter suffix.

    ``length`` is the longest sequence of each state and ``prefix`` the state of each prefix.
    """

    def __init__(self, words: list[int]):
        self.length, self.link, self.prefix = [0], [-1], []
        length, link, moves, last = self.length, self.link, [{}], 0
        for word in words:
            state, at = len(length), last
            length.append(length[last] + 1)
            link.append(0)
            moves.append({})
            while at >= 0 and word not in moves[at]:
                moves[at][word] = state
                at = link[at]
            if at >= 0:
                known = moves[at][word]
                if length[known] > length[at] + 1:
                    part = len(length)
                    length.append(length[at] + 1)
                    link.append(link[known])
                    moves.append(moves[known].copy())
                    link[known] = part
                    while at >= 0 and moves[at].get(word) == known:
                        moves[at][word] = part
                        at = link[at]
                    known = part
                link[state] = known
            last = state
            self.prefix.append(state)

    def path_tops(self) -> list[int]:
        """Splits the tree into paths that go on to the child with most states below it: each state's topmost one.

        Any way to the root meets few of these paths, at most the logarithm of the number of states.
        """
        order = np.argsort(self.length, kind="stable")[1:].tolist()
        link, size, heavy = self.link, [1] * len(self.link), [0] * len(self.link)
        for state in reversed(order):
            parent = link[state]
            size[parent] += size[state]
            if not heavy[parent] or size[state] > size[heavy[parent]]:
                heavy[parent] = state
        top = list(range(len(link)))
        for state in order:
            if heavy[link[state]] == state:
                top[state] = top[link[state]]
        return top


def last_endings(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """For every word ``i``, suffixes that end there and ended before: (``i``, where last, suffix length).

    Of suffixes that ended last at the same place the longest is among those given.
    """
    tree = SuffixTree(words)
    length, link, top = tree.length, tree.link, tree.path_tops()
    # Per path, the parts that share a colour, the one next to the root at the end.
    parts: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i, state in enumerate(tree.prefix):
        while state > 0:
            reach, colours, passed = length[state], parts[top[state]], 0
            while colours and colours[-1][0] <= reach:
                passed, before = colours.pop()
                yield i, before, passed
            if colours and passed < reach:
                yield i, colours[-1][1], reach
            colours.append((reach, i))
            state = link[top[state]]


def find_runs(words: np.ndarray, repeats: int = 4, shortest: int = 6) -> list[Run]:
    """All runs in ``words`` (numbers that are equal for equal words) of at least ``shortest`` (4 or more)
    words and ``repeats`` (3 or more) times their smallest period, by start, then period."""
    runs = []
    for a, b in _repetitive_parts(words, repeats, shortest):
        part, ends = words[a:b].tolist(), {}
        for i, before, size in last_endings(part):
            period = i - before
            if size >= (repeats - 1) * period and size + period >= shortest:
                start = i - size - period + 1
                if not start or part[start - 1] != part[start - 1 + period]:
                    ends[start, period] = i + 1
        runs += [Run(a + start, end - start, period) for (start, period), end in ends.items()]
    return sorted(runs, key=lambda r: (r.start, r.period))


def _repetitive_parts(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int]]:
    """Parts of ``words`` outside which there are no runs, so that ordinary text needs no automaton.

    Any three words in a row within a run recur at most a period away, and the period is at
    most the length of the part divided by ``repeats``.
    """
    n = len(words) - 2
    if n < max(shortest, 4) - 2:
        return []
    # Different threes with one hash only keep a part that could have gone.
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    threes = mixed[:n] ^ (mixed[1:n + 1] >> np.uint64(7)) ^ (mixed[2:] >> np.uint64(17))
    order = np.argsort(threes, kind="stable")
    gaps = np.where(np.diff(threes[order]) == 0, np.diff(order), n + repeats)
    nearest = np.empty(n, np.int64)
    nearest[order] = np.minimum(np.append(gaps, n + repeats), np.append(n + repeats, gaps))
    inside, before = nearest <= (n + 2) // repeats, -1
    while (left := int(inside.sum())) not in (0, before):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        starts, ends = edges[::2], edges[1::2]
        bound = np.where(ends - starts + 2 >= shortest, (ends - starts + 2) // repeats, 0)
        inside[inside] = nearest[inside] <= np.repeat(bound, ends - starts)
        before = left
    if not left:
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    return [(int(a), int(b) + 2) for a, b in zip(edges[::2], edges[1::2])]


def document_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its words, its runs, and its text without their repeats.

    Words are runs of anything but ASCII white space; a missing text has none. ``collapsed``
    holds the words, joined by single spaces, that no run contains after its first period.
    Each document is read on its own, by one task, in memory in proportion to its length.
    """
    def compute(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": columns["doc_id"], "n_words": [], "runs": [], "collapsed": []}
        for text in columns["text"]:
            words = (text or "").encode().split()
            numbers = defaultdict(count().__next__)
            runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), repeats, shortest)
            if runs:
                kept = np.ones(len(words), bool)
                for run in runs:
                    kept[run.start + run.period:run.start + run.length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            out["n_words"].append(len(kept) if runs else len(words))
            out["runs"].append([run._asdict() for run in runs])
            out["collapsed"].append(b" ".join(words).decode())
        return out

    return map_columns(docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text"), compute, RUN_SCHEMA)


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of :func:`document_runs`: how many runs, the one with most periods, and digests to compare texts by.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (length by period, in thousandths)
    are those of the run with the greatest length by period, the first of several; NULL
    without runs. ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    runs = F.col("runs")
    most = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size(runs) > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.select("*", most.alias("_most")).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "_most.start", "_most.length", "_most.period",
        F.expr("_most.length * 1000 div _most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
