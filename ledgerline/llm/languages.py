"""Languages of documents, and of the stretches of mixed documents.

A model learns from labelled documents how often each language has which three letters in a
row, and which scripts it is written in. Every word of a text then gets a score per language:
the scripts of its letters narrow the candidates, the letter triples tell them apart. The
Viterbi algorithm finds the best sequence of languages when every change of language costs a
penalty, so a foreign name does not split a sentence but a foreign paragraph is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.documents import map_columns, read_documents

UNKNOWN = "und"
SPAN_SCHEMA = ("doc_id long, lang_pred string, score double, "
               "spans array<struct<lang: string, first_word: long, words: long>>")
TRIPLES = 1 << 16  # letter triples are counted in this many buckets
# First code points of scripts' ranges; letters between two bounds share a script.
SCRIPT_STARTS = np.array([
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0750, 0x0780, 0x0900, 0x0980, 0x0A00, 0x0A80, 0x0B00, 0x0B80,
    0x0C00, 0x0C80, 0x0D00, 0x0D80, 0x0E00, 0x0E80, 0x0F00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1780, 0x1E00, 0x1F00,
    0x2000, 0x3040, 0x30A0, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0, 0xF900, 0xFB00, 0x10000, 0x20000], np.uint32)
LATIN_EXTENDED = 26  # the range from 0x1E00 counts as Latin, the first range
LONGEST_WORD = 40  # scripts without spaces are scored in stretches of this many characters


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per letter or mark of ``words``: the word's number, the script, the bucket of the triple that it ends, and
    whether it is a letter."""
    codes = np.frombuffer(" ".join(words).lower().encode("utf-32-le"), np.uint32)
    # ``lower`` may lengthen a word but never makes or removes a space.
    word = np.cumsum(codes == 32)
    kind = _letter_kind(codes)
    letter = kind > 0
    padded = np.concatenate([np.array([32, 32], np.uint32), np.where(letter, codes, 32)]).astype(np.uint64)
    triple = padded[:-2] * np.uint64(0x9E3779B1) + padded[1:-1] * np.uint64(0x85EBCA77) + padded[2:] * np.uint64(0xC2B2AE3D)
    triple = (triple ^ (triple >> np.uint64(15))) % np.uint64(TRIPLES)
    script = np.searchsorted(SCRIPT_STARTS, codes, "right") - 1
    script[script == LATIN_EXTENDED] = 0
    return word[letter], script[letter], triple[letter].astype(np.int64), kind[letter] == LETTER


MARK, LETTER = 1, 2
_KINDS = np.zeros(0, np.uint8)


def _letter_kind(codes: np.ndarray) -> np.ndarray:
    """``LETTER`` or ``MARK`` (an accent of its own, say) for code points within words, else 0."""
    global _KINDS
    if not len(_KINDS):
        import unicodedata

        kinds = {"L": LETTER, "M": MARK}
        _KINDS = np.array([kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)
    return _KINDS[codes]


def _words(text: str) -> list[str]:
    words = text.split()
    if words and max(map(len, words)) > LONGEST_WORD:
        words = [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and per triple bucket and script the log share in each."""

    languages: list[str]
    triples: np.ndarray  # (TRIPLES, languages)
    scripts: np.ndarray  # (scripts, languages)
    penalty: float = 12.0  # what a change of language costs, in log likelihood

    @cached_property
    def tagger(self) -> LanguageTagger:
        """Made once per worker process, so that tasks share the words it has met."""
        return LanguageTagger(self)


def train_language_model(labelled: DataFrame, max_documents: int = 20_000) -> LanguageModel:
    """Learns from the rows of ``labelled`` that have a ``text`` and a ``lang``.

    Of more than ``max_documents`` rows about that many are used, picked by a hash of their
    text. Tasks count in place; the caller receives at most one count per bucket and language.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, max_documents / max(rows.count(), 1))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                _, script, triple, _ = _letters(_words(text))
                counts = seen.setdefault(lang, np.zeros(TRIPLES + len(SCRIPT_STARTS), np.int64))
                np.add.at(counts, triple, 1)
                np.add.at(counts, TRIPLES + script, 1)
        for lang, counts in seen.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "bucket": found, "n": counts[found]})

    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    totals = np.zeros((TRIPLES + len(SCRIPT_STARTS), len(languages)))
    totals[table["bucket"].to_numpy(int), np.searchsorted(languages, table["lang"])] = table["n"]

    def log_share(part: np.ndarray, prior: float) -> np.ndarray:
        return np.log((part + prior) / (part.sum(axis=0) + prior * len(part))).astype(np.float32)

    return LanguageModel(languages, log_share(totals[:TRIPLES], 0.1), log_share(totals[TRIPLES:], 1e-3))


class LanguageTagger:
    """Finds languages of texts; keeps the scores of words already met, up to ``max_words`` of them."""

    def __init__(self, model: LanguageModel, max_words: int = 100_000):
        self.model, self.penalty, self.max_words = model, np.float32(model.penalty), max_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages) + 1), np.float32)  # the last column counts letters

    def _learn(self, words: list[str]) -> None:
        word, script, triple, letter = _letters(words)
        new = np.zeros((len(words), self.scores.shape[1]), np.float32)
        new[:, -1] = np.bincount(word, letter, minlength=len(words))
        per_letter = self.model.triples[triple] + self.model.scripts[script]
        for k in range(len(self.model.languages)):
            new[:, k] = np.bincount(word, per_letter[:, k], minlength=len(words))
        self.known.update(zip(words, range(len(self.scores), len(self.scores) + len(words))))
        self.scores = np.concatenate([self.scores, new])

    def tag(self, texts: list[str]) -> list[tuple[list[str], np.ndarray, np.ndarray]]:
        """Per text: its words, the number of each word's language, and each word's count of letters."""
        if len(self.known) > self.max_words:
            self._forget()
        words = [_words(text) for text in texts]
        new = list(set().union(*words).difference(self.known))
        if new:
            self._learn(new)
        lengths = np.array([len(w) for w in words], np.int64)
        rows = np.fromiter((self.known[w] for ws in words for w in ws), np.int64, int(lengths.sum()))
        found = self.scores[rows]
        path = self._viterbi(found[:, :-1], lengths)
        ends = np.cumsum(lengths)
        return [(w, path[e - n:e], found[e - n:e, -1]) for w, e, n in zip(words, ends, lengths)]

    def _viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best languages for texts laid end to end; all texts advance by one word per step."""
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        best = np.zeros((len(lengths), scores.shape[1]), np.float32)
        origin = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
        stay = np.arange(scores.shape[1])
        for step, n in enumerate(active):
            before, at = best[:n], starts[:n] + step
            top = before.argmax(axis=1)
            change = before[np.arange(n), top][:, None] - self.penalty
            origin[at] = np.where(before >= change, stay, top[:, None])
            best[:n] = np.maximum(before, change) + scores[at]
        path = np.zeros(len(scores), np.int64)
        current = best.argmax(axis=1)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            at = starts[:n] + step
            path[at] = current[:n]
            current[:n] = origin[at, current[:n]]
        return path


def _languages_of(model: LanguageModel, texts: list[str | None]) -> Iterator[tuple[str, float, list[dict]]]:
    """Main language, its share of the letters, and the spans, for each text."""
    for at in range(0, len(texts), 1000):
        part = [text or "" for text in texts[at:at + 1000]]
        tagged = model.tagger.tag(part) if model.languages else [([], np.zeros(0, int), np.zeros(0))] * len(part)
        for _, path, letters in tagged:
            if not letters.sum():
                yield UNKNOWN, 0.0, []
                continue
            share = np.bincount(path, letters)
            edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
            yield (model.languages[int(share.argmax())], float(share.max() / share.sum()), [
                {"lang": model.languages[path[a]], "first_word": a, "words": b - a} for a, b in zip(edges, edges[1:])])


def tag_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``, in one pass: its ``doc_id`` and

    * ``lang_pred``: the language with most letters, ``und`` if there are no letters (or no text);
    * ``score``: its share of the letters, 0 to 1;
    * ``spans``: the languages in order, as (lang, first_word, words) over white-space separated words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(columns: dict[str, list]) -> dict[str, list]:
        found = list(_languages_of(shared.value, columns["text"]))
        return {"doc_id": columns["doc_id"], **dict(zip(("lang_pred", "score", "spans"), map(list, zip(*found))))}

    return map_columns(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), tag, SPAN_SCHEMA)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Languages of the ``documents`` under ``base``, by a model of those not held out."""
    docs = read_documents(spark, base)
    tagged = tag_languages(docs, train_language_model(docs.where(~held_out())))
    return tagged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs``, all columns, without those in no language: a missing text, or one without letters.

    Texts in several languages stay. A model that has learned no language tells nothing apart,
    so everything stays.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _languages_of(shared.value, batch.column(at).to_pylist())
            yield batch.filter(pa.array([lang != UNKNOWN for lang, _, _ in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
