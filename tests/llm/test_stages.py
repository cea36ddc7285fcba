"""What the filtering stages keep when ids repeat or are missing, labels are missing and column names clash.

All texts are invented.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm.languages import SCRIPT_STARTS, TRIPLES, LanguageModel, held_out, tag_languages, train_language_model
from ledgerline.llm.passages import document_passages, drop_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _ranges long, ranges string, row int, text_key int"


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, lang, "s", 0, "own", 7, "r", 1, 2) for i, text, lang in rows], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"{rng.choice(['river', 'stone', 'garten', 'und'])}{rng.randrange(10_000)}" for _ in range(n)]


def repeats() -> list[tuple]:
    """A passage of 60 words that ids 1 and 2 have; id 2 has four texts, of which one is new and one is short."""
    passage = words(1, 60)
    return [(1, " ".join(passage), "en"), (2, " ".join(words(2, 30) + passage + words(3, 5)), "en"),
            (2, " ".join(words(4, 100)), "en"), (2, "short text", "en"), (2, None, None), (None, " ".join(passage), "en"),
            (3, " ".join(words(4, 100)), "en")]


def test_texts_that_share_an_id_keep_their_own_words(spark):
    kept = drop_repeated_passages(table(spark, repeats()))
    assert kept.columns == table(spark, []).columns
    got = sorted(((r.doc_id, r.text, r._id, r._ranges, r.ranges) for r in kept.collect()), key=repr)
    want = [(i, text, "own", 7, "r") for i, text, _ in repeats()]
    want[1] = (2, " ".join(words(2, 30) + words(3, 5)), *want[1][2:])
    want[6] = (3, "", *want[6][2:])
    assert got == sorted(want, key=repr)


def test_report_of_texts_that_share_an_id(spark, tmp_path):
    table(spark, repeats()).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_passages(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == [
        (1, 60, 0), (2, 0, 0), (2, 2, 0), (2, 95, 60), (2, 100, 0), (3, 100, 100)]


def test_rows_without_an_id_and_rows_delivered_twice(spark):
    text, other = " ".join(words(5, 80)), " ".join(words(6, 80))
    docs = table(spark, [(4, text, "en"), (4, text, "en"), (9, text, "en"), (5, other, "en"), (None, other, "en"), (None, other, "en")])
    kept = corpus_pipeline.remove_near_copies(spark, docs, "")
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 0, 4, 5] and kept.columns == docs.columns


def test_documents_without_labels_stay(spark):
    docs = table(spark, [(k, " ".join(words(k, 20)), None) for k in range(5)])
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 5


def test_texts_without_letters_are_in_no_language(spark):
    learned = table(spark, [(k, " ".join(words(k, 30)), "de") for k in range(20)])
    model = train_language_model(learned.where(~held_out()))
    odd = [(1, "❤️ ❤️"), (2, "́ ̈"), (3, "12 3!"), (4, None), (5, ""), (6, "éẗ"), (7, "❤️ garten")]
    found = {r.doc_id: r.lang_pred for r in tag_languages(table(spark, [(i, t, None) for i, t in odd]), model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "und", 5: "und", 6: "de", 7: "de"}


def test_mixed_texts_stay(spark):
    labelled = [(k, " ".join(random.Random(k).choices(w, k=50)), lang) for k in range(60) for lang, w in [
        [("en", ["the", "weather", "through"]), ("de", ["nicht", "zwischen", "schön"]), ("fr", ["quelque", "aujourd", "voilà"])][k % 3]]]
    model = train_language_model(table(spark, labelled))
    mixed = " ".join(text for _, text, _ in labelled[:3])
    (row,) = tag_languages(table(spark, [(100, mixed, None)]), model).collect()
    assert [(s.lang, s.words) for s in row.spans] == [("en", 50), ("de", 50), ("fr", 50)]
    assert corpus_pipeline.identify_language(spark, table(spark, [*labelled, (100, mixed, None)]), "").count() == 61


@pytest.mark.parametrize("languages", [1, 2, 3])
def test_best_sequence_of_languages(languages):
    """The chosen languages score as well as the best of all possible sequences."""
    rng = np.random.default_rng(languages)
    model = LanguageModel([str(k) for k in range(languages)], np.zeros((TRIPLES, languages), np.float32),
                          np.zeros((len(SCRIPT_STARTS), languages), np.float32), penalty=3.0)
    lengths = np.array([5, 0, 1, 6, 3])
    scores = rng.integers(-9, 9, (int(lengths.sum()), languages)).astype(np.float32)
    path = model.tagger._viterbi(scores, lengths)

    def value(part: np.ndarray, choice) -> float:
        return float(part[np.arange(len(part)), list(choice)].sum() - 3.0 * np.count_nonzero(np.diff(choice)))

    for end, n in zip(np.cumsum(lengths), lengths):
        if n:
            part = scores[end - n:end]
            assert value(part, path[end - n:end]) == max(value(part, c) for c in itertools.product(range(languages), repeat=int(n)))
