"""Aligned tokens against a version that goes through every text byte by byte. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from runalerts.llm import token_links
from runalerts.llm.queries import read_pieces, read_tokenizer

SCHEMA = "doc_id long, text string, copies long, print string, row string"


def _ends(tokens):
    out, end = [], 0
    for token in tokens:
        end += len(token)
        out.append(end)
    return out


def _brute(rows):
    first = Tokenizer.from_str(read_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=read_pieces())
    links, groups, sizes = [], [], []
    for _, text, *_ in rows:
        links.append([]), groups.append(0), sizes.append((0, 0, ""))
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        a_ends = _ends([first.id_to_token(i) for i in a.ids])  # one character stands for each byte
        b = second.encode(text)
        names = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if b"".join(b_bytes) != (" " + text).encode():
            continue
        b_ends, at_a, at_b, written, side = _ends(b_bytes), 0, 0, [], ([], [])
        for byte in range(1, a_ends[-1] + 1):
            pair = (a.ids[at_a], b[at_b])
            ends = a_ends[at_a] == byte, b_ends[at_b] == byte
            if any(ends):
                links[-1].append(pair)
            if ends[0]:
                side[0].append(str(pair[0]))
                at_a += 1
            if ends[1]:
                side[1].append(str(pair[1]))
                at_b += 1
            if all(ends):
                written.append(",".join(side[0]) + "|" + ",".join(side[1]))
                side = ([], [])
        groups[-1] = len(written)
        sizes[-1] = (len(a.ids), len(b), hashlib.sha256(";".join(written).encode()).hexdigest())
    counts = Counter(pair for own in links for pair in set(own))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    out = [
        (row[0], n_a, n_b, g, len(own), sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own), digest)
        for row, own, g, (n_a, n_b, digest) in zip(rows, links, groups, sizes)
    ]
    return out, counts


def test_aligned_tokens_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_links, "SLICE_BYTES", 600)
    monkeypatch.setattr(token_links, "PART_BYTES", 50)  # buckets are split
    monkeypatch.setattr(token_links, "COMMON", 8)
    texts = [
        "The quick brown fox jumps over the lazy dog.", "Überraschung! naïve café 東京 🙂", "the fox", "  two  spaces\n\nand lines\t",
        "<|endoftext|> <s> </s> <unk> <0x41>", "x", " ", "", None, "nul \x00 byte", "▁ joined ▁▁", "antidisestablishmentarianism " * 80,
        "12345678901234567890", "the fox\r\n", "a" * 3000,
    ]
    rows = [(i, t, 1, "p", "r") for i, t in enumerate(texts)]
    rows += [(100 + i, "the fox jumps", 5, None, None) for i in range(9)] + [(None, "the fox", None, None, None), rows[0]]
    got, counts = token_links.compare(spark.createDataFrame(rows, SCHEMA), read_tokenizer(), read_pieces())
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected, expected_counts = _brute(rows)
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(expected, key=order)
    assert {(r.a_id, r.b_id): r.documents for r in counts.collect()} == dict(expected_counts)


def test_empty_table(spark):
    got, counts = token_links.compare(spark.createDataFrame([], SCHEMA), read_tokenizer(), read_pieces())
    assert got.count() == counts.count() == 0
