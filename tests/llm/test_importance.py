"""Importance resampling against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from runalerts.llm import importance

SCHEMA = "doc_id long, text string, weight string, n long, score string, rank long"


def _rows():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["Größe", "ÄB", "naïve", "x" * 300]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "...", "one, two;three\tFOUR\nfive-5 " * 30, "A" * 3000, " joined words " * 25]
    rows = [(i, t, "w", 1, "s", 2) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[4], None, None, None, None)]


def _features(text, longest):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def _brute(rows, target, longest):
    documents = [(r[0], *_features(r[1], longest)) for r in rows]
    wanted = [b for t in target for b in _features(t, longest)[1]]
    held = [b for _, _, found in documents for b in found]
    S, T = len(held), len(wanted)
    gain = {
        b: math.floor(1000 * math.log((wanted.count(b) + 1) * (S + 10000) / ((held.count(b) + 1) * (T + 10000))))
        for b in set(held)
    }
    out = []
    for doc_id, n_words, found in documents:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    return out, able[: 10 * len(able) // 100]


@pytest.mark.parametrize("longest", [1, 2])
def test_weights_and_draw_match_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "STRETCH_BYTES", 40)  # texts are read in several stretches
    monkeypatch.setattr(importance, "HEAD", 64)  # most words are in the tail
    rows, target = _rows(), ["w1 w2 w3 w1 w2 Größe", None, "w7 w7 w7"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = importance.resample(spark.createDataFrame(rows, SCHEMA), benchmark, longest=longest).collect()
    every, drawn = _brute(rows, target, longest)
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got), key=order) == sorted(every, key=order)
    ranked = sorted((r.rank, r.doc_id) for r in got if r.rank)
    assert ranked == [(i + 1, r[0]) for i, r in enumerate(drawn)] and ranked


def test_nothing_to_draw_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert importance.resample(empty, empty).count() == 0
    short = spark.createDataFrame([(1, "few words", None, None, None, None)], SCHEMA)
    assert [(r.n_features, r["rank"]) for r in importance.resample(short, empty).collect()] == [(2, None)]
