"""Byte-level BPE as a transducer: encoding, and streaming decoding.

The merge ranks are compiled into a finite-state transducer over bytes. Read as a
non-deterministic machine, a configuration says "after token ``last`` a further token has
begun and its bytes so far lead to this node of the vocabulary's trie". A state of the
deterministic machine is the set of configurations possible after some bytes; states and
transitions are made when a text first needs them. Of the tokens that can end at a position
exactly one follows its predecessor the way the merges would have it, so each step yields the
last token of the text so far. Earlier tokens are final once no vocabulary token can span the
position, which bounds how far the encoder has to look ahead.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.documents import map_columns, read_documents, tokenizer_path
from ledgerline.llm.tokens import WordEncoder

RESULT_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
NEVER = float("inf")


class BytePairTransducer:
    """Encodes one word (bytes) at a time with the merges that ``ranks`` (token bytes -> id) stand for."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 400_000):
        self.ranks = ranks
        self.token = {rank: word for word, rank in ranks.items()}
        self.max_states = max_states
        self.children: list[dict[int, int]] = [{}]  # the vocabulary's trie
        self.ends: list[int | None] = [None]  # the token that ends at a node
        for word, rank in ranks.items():
            node = 0
            for byte in word:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][byte]
            self.ends[node] = rank
        self.edges: dict[int, tuple[list, list] | None] = {}
        self._forget()

    def _forget(self) -> None:
        self.allowed: dict[tuple[int | None, int], bool] = {}  # pairs of tokens that may follow one another
        start = ((None, 0),)
        self.states: dict[tuple, int] = {start: 0}
        self.configurations: list[tuple] = [start]
        self.steps: list[dict[int, tuple[int, int, bool]]] = [{}]

    def _merged(self, token: int) -> tuple[list, list] | None:
        """How the merges build ``token``: its left and its right edge over time.

        Each edge lists (bytes at that edge, rank of the merge that absorbs them). None when
        the merges do not build this token from its own bytes.
        """
        if token not in self.edges:
            parts = [bytes([b]) for b in self.token[token]]
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            whole = len(parts) == 1
            self.edges[token] = ([*left, (parts[0], NEVER)], [*right, (parts[-1], NEVER)]) if whole else None
        return self.edges[token]

    def _adjacent(self, first: int | None, second: int) -> bool:
        """Whether the merges leave ``first`` and ``second`` side by side, joining nothing across their border."""
        after = self._merged(second)
        if first is None or after is None:
            return after is not None
        right, left = self._merged(first)[1], after[0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = right[i], left[j]
            across = self.ranks.get(a + b, NEVER)
            # At equal ranks the leftmost pair merges first.
            if across < a_until and across <= b_until and across != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[int, int, bool]:
        """Makes the transition: the next state, the last token so far, and whether it is final."""
        moved = [(last, self.children[node][byte]) for last, node in self.configurations[state]
                 if byte in self.children[node]]
        for last, node in moved:
            token = self.ends[node]
            if token is not None:
                if (last, token) not in self.allowed:
                    self.allowed[last, token] = self._adjacent(last, token)
                if self.allowed[last, token]:
                    break
        going_on = tuple((last, node) for last, node in moved if self.children[node])
        reached = (*going_on, (token, 0))
        if reached not in self.states:
            self.states[reached] = len(self.configurations)
            self.configurations.append(reached)
            self.steps.append({})
        result = self.steps[state][byte] = (self.states[reached], token, not going_on)
        return result

    def encode(self, word: bytes) -> list[int]:
        """The token ids of ``word``."""
        if word in self.ranks:
            return [self.ranks[word]]
        if len(self.configurations) > self.max_states:
            self._forget()
        out: list[int] = []
        pending: list[int] = []  # the last token at each position since the latest final one
        state, steps = 0, self.steps
        for byte in word:
            step = steps[state].get(byte) or self._step(state, byte)
            state = step[0]
            pending.append(step[1])
            if step[2]:
                out += self._settled(pending)
                pending.clear()
        return out + self._settled(pending)

    def _settled(self, pending: list[int]) -> list[int]:
        at, tokens = len(pending), []
        while at > 0:
            tokens.append(pending[at - 1])
            at -= len(self.token[pending[at - 1]])
        return tokens[::-1]

    def decode(self, ids: Iterable[int], at_once: int = 50_000) -> Iterator[str]:
        """The text of ``ids`` piece by piece; a character whose bytes are not all there yet waits.

        Bytes that are not UTF-8 become replacement characters.
        """
        machine, ids = codecs.getincrementaldecoder("utf-8")("replace"), list(ids)
        for at in range(0, len(ids), at_once):
            yield machine.decode(b"".join(map(self.token.__getitem__, ids[at:at + at_once])))
        yield machine.decode(b"", final=True)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines) if word}


@lru_cache(maxsize=2)
def byte_pair_encoder(path: str) -> tuple[BytePairTransducer, WordEncoder]:
    """Transducer and text encoder for a rank file, kept for all tasks of a worker process."""
    transducer = BytePairTransducer(read_ranks(path))
    return transducer, WordEncoder(lambda word: transducer.encode(word.encode()))


def round_trip_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encodes every text with the rank file ``ranks`` and decodes the ids again.

    One row per row of ``docs``, in one pass without a shuffle; a missing text counts as
    empty. Digests are SHA-256 of the ids as little-endian unsigned 32-bit integers and of
    the decoded bytes.
    """

    def digest(columns: dict[str, list]) -> dict[str, list]:
        transducer, encoder = byte_pair_encoder(ranks)
        out: dict[str, list] = {"doc_id": columns["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for at in range(0, len(columns["text"]), 1000):
            for ids in encoder.encode(columns["text"][at:at + 1000]):
                decoded = hashlib.sha256()
                for text in transducer.decode(np.frombuffer(ids, "<u4").tolist()):
                    decoded.update(text.encode())
                out["n_tokens"].append(len(ids) // 4)
                out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                out["decoded_sha256"].append(decoded.hexdigest())
        return out

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_columns(texts, digest, RESULT_SCHEMA)


def byte_pair_round_trip(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Encodes and decodes every text of the ``documents`` under ``base`` with a many-language vocabulary."""
    return round_trip_digests(read_documents(spark, base), ranks or tokenizer_path("byte_bpe_multi_50k.tiktoken"))
