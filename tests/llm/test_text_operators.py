"""Text operators against brute-force versions, on small made-up rows that include odd ones.

Texts, secrets and licence lines below are invented for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import (
    byte_pairs, fingerprints, languages, licenses, near_copies, neighbours, packing, passages, secrets, token_files,
)
from ledgerline.llm.documents import tokenizer_path
from ledgerline.llm.tokens import WORD_PATTERN

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, bucket int"
ENGLISH = "the and of that with from this which have were been their would there could other about these".split()
GERMAN = "der die und nicht eine sich auch werden einer nach wird durch mehr zwischen immer jahre unter schon".split()


def made_texts() -> dict[int, str | None]:
    rng = random.Random(11)
    passage = [f"word{rng.randrange(900)}" for _ in range(90)]
    texts: dict[int, str | None] = {0: None, 3: "", 4: "   \n\t", 7: "é漢字😀 don't  stop\r\n", 9: "one", 10: "1234 !!", 11: "x" * 30_000}
    for k in range(60):
        words = [rng.choice(GERMAN if k % 3 == 0 else ENGLISH) + rng.choice(["", "s", "er", "ly"]) for _ in range(rng.randrange(1, 200))]
        texts[20 + 5 * k] = " ".join(words[:50] + (passage if k % 4 == 0 else []) + words[50:]) + "."
    texts[400] = texts[25]
    texts[401] = texts[25] + " edited"
    texts[402] = 'password = "hunter2hunter2" AKIA' + "Q7X2" * 5 + " " + "0a1b" * 8 + " token: abc secret=a1b2c3d4"
    texts[403] = "Licensed under CC BY-NC 4.0. CC BY, GNU General Public License version 3 or any later. All rights reserved"
    texts[404] = "the " * 300
    texts[405] = ("under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                  "version 2 of the License, or (at your option) any later version.")
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def base(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs"))
    rows = [(i, t, "de" if i >= 20 and (i - 20) % 15 == 0 and i < 400 else "en", None, None, "clash", 1) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/none/documents.parquet")
    return folder


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


QUERIES = (secrets.document_secrets, fingerprints.document_fingerprints, token_files.token_file_index, passages.document_passages,
           near_copies.near_copies, byte_pairs.byte_pair_round_trip, packing.packed_sequences, licenses.document_licenses,
           languages.document_languages, corpus_pipeline.run)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_table_gives_no_rows(spark, base, query):
    assert query(spark, f"{base}/none").isEmpty()


def test_secrets(spark, base, texts):
    found = by_id(secrets.document_secrets(spark, base))
    for i, text in texts.items():
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, pattern, group, least) in enumerate(secrets.FORMS)
                       for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least)
        assert found[i]["base_sha256"] == sha(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans).encode())
    assert (found[402]["n_assign"], found[402]["n_access"], found[402]["n_hex"]) == (2, 1, 1)


def test_masked_secrets_leave_other_text_alone(spark):
    rng = random.Random(8)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(1000)]
    ratios = secrets.train_random_model(spark.createDataFrame(
        [(a + b, False) for a in ENGLISH for b in ENGLISH] + [(key, True) for key in keys], "token string, random boolean"))
    token, letters = "q9Zx7LpW2vRt8KmB4nYc6HdF", "qZxLpWvRtKmBnYcHdFgJ"  # made up for this test
    df = spark.createDataFrame([(None,), ("",), ("password=abcdef1 ok",), (f"see {token} there",), (f"see {letters} there",), ("internationalization of words",)], "t string")
    assert [r[0] for r in df.select(secrets.mask_secrets(F.col("t"), ratios)).collect()] == [
        None, "", "password=[SECRET] ok", "see [SECRET] there", "see [SECRET] there", "internationalization of words"]


def test_random_keys_are_told_from_paths_and_names(spark):
    """Keys, paths and names are made up here, from words and letters that the models have not seen together."""
    rng = random.Random(3)

    def words(seed: int, n: int) -> list[str]:
        own = random.Random(seed)
        return ["".join(own.choice(["ta", "re", "mi", "sol", "ker", "an", "ist", "ode", "lun", "pa"]) for _ in range(own.randint(1, 4))) for _ in range(n)]

    docs = spark.createDataFrame([(" ".join(words(k, 80)) + f" {k} 20{k % 30:02d}",) for k in range(300)] + [(None,), ("",)], "text string")
    ratios = secrets.train_random_model(secrets.sample_tokens(docs))
    unseen = words(999, 400)
    alphabets = (string.ascii_letters + string.digits, string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase + string.digits)
    keys = ["".join(rng.choices(letters, k=24)) for letters in alphabets for _ in range(100)]
    names = [mark.join(rng.sample(unseen, 6)) for mark in ("/", "_", "-") for _ in range(100)]
    names += ["".join(w.title() for w in rng.sample(unseen, 6)) for _ in range(100)] + ["/opt/" + "/".join(rng.sample(unseen, 5)) + "/v12" for _ in range(100)]
    tokens = spark.createDataFrame([(k, True) for k in keys] + [(n, False) for n in names], "token string, key boolean")
    found = tokens.groupBy("key").agg(F.avg((F.size(secrets.find_secrets(F.col("token"), ratios)) > 0).cast("int"))).collect()
    shares = {row[0]: row[1] for row in found}
    assert shares[True] >= 0.95 and shares[False] < 0.01


def test_edited_fingerprints(spark, base, texts):
    found, ids = by_id(fingerprints.document_fingerprints(spark, base)), sorted(texts, reverse=True)
    prints = {i: int(found[i]["fingerprint"], 16) for i in ids}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        cut = len(text) // 3
        assert found[i]["edited_sha256"] == sha((text[:len(text) - cut] + following[:cut]).encode())
        assert found[i]["near_next"] == 1 - (prints[i] ^ prints[after]).bit_count() / 64
        if i % 50 == 0:
            assert found[i]["n_near"] == sum((prints[i] ^ p).bit_count() <= 3 for p in prints.values())
    assert prints[25] == prints[400]


def test_token_files_hold_the_corpus_in_order(spark, base, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found, start = by_id(token_files.token_file_index(spark, base)), 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packing_is_whole_and_tight(spark, base, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows, sequences, pieces = packing.packed_sequences(spark, base).collect(), {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append(r)
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(n for _, n in places) <= 2048
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for r in pieces[i]:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
        assert sum(r["length"] for r in pieces[i]) == len(ids)
    assert len(sequences) <= 1.2 * sum(r["length"] for r in rows) / 2048 + 1


def test_best_fit_plan_places_every_piece_once():
    counts = {2048: 3, 1500: 40, 700: 100, 548: 55, 3: 900, 1: 5}
    plan, used = packing.best_fit_plan(counts, 2048), Counter()
    for length, a, b, first, offset in plan:
        for k in range(b - a):
            used.update((first + k, t) for t in range(offset, offset + length))
    assert max(used.values()) == 1 and len(used) == sum(n * c for n, c in counts.items())
    assert {n: sum(b - a for length, a, b, *_ in plan if length == n) for n in counts} == counts


def test_byte_pairs_agree_with_the_library(spark, base, texts):
    ranks = byte_pairs.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_pairs.byte_pair_round_trip(spark, base))
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert tuple(found[i]) == (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha((text or "").encode()))


def test_passages_of_earlier_documents_go(spark, base, texts):
    found, seen = by_id(passages.document_passages(spark, base)), set()
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(found[i]) == (i, len(words), len(gone), sha(kept.encode())), i
        seen.update(windows)


def test_footer_of_many_documents_does_not_fill_one_index(spark, monkeypatch):
    footer = " ".join(f"foot{k}" for k in range(60))
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(45)) + f" {footer} end{i}") for i in range(1500)]
    rows += [(2000 + i, text) for i, text in rows[-20:]]
    build = passages.FmIndex

    def small_index(text, owner, depth):
        assert len(text) < 50_000
        return build(text, owner, depth)

    monkeypatch.setattr(passages, "FmIndex", small_index)
    found = by_id(passages.repeated_windows(spark.createDataFrame(rows, "doc_id long, text string"), shards=4))
    assert set(found) == {i for i, _ in rows} - {0}
    for i, row in found.items():
        starts = sorted(r["first"] + k for r in row["ranges"] for k in range(r["n"]))
        assert starts == (list(range(57)) if i >= 2000 else list(range(45, 56)))


def test_near_copies(spark, base, texts):
    found = by_id(near_copies.near_copies(spark, base))
    for i, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i]["fingerprint"] == f"{bits:016x}"
    root = {i: i for i in texts}
    for _ in texts:  # labels move along links until nothing changes
        for i in texts:
            root[i] = min(root[j] for j in texts if (int(found[i]["fingerprint"], 16) ^ int(found[j]["fingerprint"], 16)).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in found.items()} == root


def test_all_close_pairs_are_linked_across_shards(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 63, (300, 4)).astype(np.uint64)
    points = np.unique(np.concatenate([centres, *(np.bitwise_xor.accumulate(flips, axis=1).T ^ centres)]))
    prints = spark.createDataFrame([(int(p),) for p in points], "fingerprint long")
    linked = {r["node"]: r["root"] for r in near_copies.linked_fingerprints(prints, 2, shard_size=60).collect()}
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    for a, b in zip(*np.nonzero(np.triu(close, 1))):
        assert linked[int(points[a])] == linked[int(points[b])]
    assert len(set(linked.values())) >= 290


def test_licences(spark, base, texts):
    found = by_id(licenses.document_licenses(spark, base))
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        starts = {p: [k for k in range(len(words)) if words[k:k + len(p.split())] == p.split()] for p in licenses.PHRASES}
        places = sorted(k for ks in starts.values() for k in ks)
        expected = (len(words), len(places), *((places[0], places[-1]) if places else (None, None)),
                    ",".join(sorted(licenses.PHRASES[p] for p, ks in starts.items() if ks)))
        assert tuple(found[i])[1:6] == expected
    labels = found[403]["labels"].split(",")
    assert "CC-BY-NC-4.0" in labels and "GPL-3.0-or-later" in labels and "GPL-3.0" not in labels
    notice = found[405]["labels"].split(",")
    assert "GPL-2.0-or-later" in notice and "GPL-2.0" not in notice


def test_languages_of_held_out_and_mixed_texts(spark, base):
    found = by_id(languages.document_languages(spark, base))
    assert {found[i]["lang_pred"] for i in (0, 3, 4, 10)} == {"und"}
    judged = [i for i in range(20, 320, 5) if found[i]["held_out"]]
    right = [found[i]["lang_pred"] == ("de" if (i - 20) % 15 == 0 else "en") for i in judged]
    assert sum(right) >= 0.9 * len(right)
    rows = [(k, " ".join(words), lang) for k, (words, lang) in enumerate([(ENGLISH * 9, "en"), (GERMAN * 9, "de")])]
    model = languages.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, " ".join(ENGLISH * 2 + GERMAN * 3))], "doc_id long, text string")
    row = languages.tag_languages(mixed, model).first()
    assert [s["lang"] for s in row["spans"]] == ["en", "de"] and row["lang_pred"] == "de" and 0.5 < row["score"] < 0.8


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1200, 16)).astype(np.float32)
    vectors[300:700] = vectors[300]  # one very common vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] + [1.0] * 15), (5150, [None] * 16), (5200, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, list_size=100).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    assert set(found) == set(range(0, 1200, 50))
    hits = 0
    for query, answers in found.items():
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(1200), -scores))[:5]
        assert [rank for rank, *_ in sorted(answers)] == [1, 2, 3, 4, 5]
        hits += len(set(best) & {v for _, v, _ in answers})
        if 300 <= query < 700:
            assert [v for _, v, _ in sorted(answers)] == best.tolist()
    assert hits >= 0.9 * 5 * len(found)


def test_neighbours_among_many_lists(spark):
    vectors = np.random.default_rng(6).normal(size=(6000, 48)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, list_size=10).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scores = unit[::20] @ unit.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -2
    best = {(20 * q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:5]}
    assert len(found) == 1500 and len(found & best) >= 0.9 * 1500


def test_centroid_graph_and_distance_limit():
    # Vectors in groups of very different spread, so that some queries need far more lists than others.
    rng = np.random.default_rng(8)
    spread = np.repeat(rng.uniform(0.05, 1.5, 100), 120)[:, None]
    vectors = neighbours._unit(np.repeat(rng.normal(size=(100, 24)), 120, axis=0) + spread * rng.normal(size=(12000, 24)))
    graph = neighbours.CentroidGraph.build(neighbours.balanced_centroids(vectors, 1200))
    assert len(graph.centroids) >= 1000
    points = vectors[::40]
    walked = graph.nearest(points, 32)[0]  # 32 lists of 16 links each cannot cover all centroids
    nearest = np.argsort(-(points @ graph.centroids.T), axis=1)[:, :32]
    assert np.mean([len(set(a) & set(b)) / 32 for a, b in zip(walked, nearest)]) >= 0.9

    scores = points @ vectors.T
    scores[np.arange(300), np.arange(0, 12000, 40)] = -2
    best = np.argsort(-scores, axis=1)[:, :5]
    width, ratio = neighbours.reach_for_recall(graph, points[::2], vectors[best[::2]], 0.9, 20, 4, 1.1)
    lists, stored = graph.lists(vectors, 4, 1.1)
    read, chosen = graph.lists(points[1::2], width, ratio)
    found = [len(set(own[near]) & set(lists[v][stored[v]])) > 0 for own, near, row in zip(read, chosen, best[1::2]) for v in row]
    assert np.mean(found) >= 0.88
    assert chosen.sum(axis=1).min() < chosen.sum(axis=1).max() / 2  # the limit, not a number, decides


def test_pipeline_keeps_columns_and_documents(spark, base, texts):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        docs = kept
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 400 not in left and 25 in left and "hunter2" not in left[402] and 3 not in left
    assert corpus_pipeline.run(spark, base).select("doc_id").distinct().count() == len(left)
