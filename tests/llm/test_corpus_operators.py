"""The corpus operators on small built rows, against brute force, round trips and odd rows.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from runalerts.llm import jaccard, packing, permutation_index, quality, queries, sentence_pieces, suffix_levels, tag_paths, text_arrays, toxicity, warc
from runalerts.llm.queries import read_pieces, read_tokenizer
from runalerts.llm.token_counts import token_count

DOCUMENT = "doc_id long, text string, source string, removed string, print long"
WORDS = "river stone garden window table morning letter winter music paper bridge summer forest candle mirror".split()


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def _documents(spark):
    """Copies, near copies, shared passages, and odd rows; two columns have names that the operators use."""
    rng = random.Random(5)
    texts = [_text(rng, rng.randrange(12, 120)) for _ in range(30)]
    near = texts[0].split()
    near[3] = "changed"
    passage = _text(rng, 30)
    texts += [texts[0], texts[1], " ".join(near), f"Before. {passage} after é", f"Else\n{passage}", "short", "", None, " ", "é" * 60, "é" * 61]
    texts.append(_text(rng, 4000))
    rows = [(i, t, "s", "r", 1) for i, t in enumerate(texts)]
    rows += [rows[2], (None, texts[3], None, None, None), (7, "another text under a repeated id", "s", None, 2)]
    return spark.createDataFrame(rows, DOCUMENT)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _grams(text):
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_band_plan_reaches_the_recall():
    bands, rows = jaccard.band_plan(0.8, 0.99, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.99


def test_similar_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 2)  # even small groups are compared by several tasks
    documents = _documents(spark)
    rows = documents.collect()
    sets = [_grams(r.text) for r in rows]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = jaccard.similar(documents).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == Counter((r.doc_id, n) for r, n in zip(rows, links))
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None and r.doc_id != 7}
    assert classes[30] == classes[32] == 0 and classes[31] == 1 and classes[5] == 5
    kept = jaccard.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {30, 31, 32, None}.isdisjoint(ids) and ids.count(2) == 1 and {0, 1, 3} <= set(ids)


def test_repeated_passages_match_brute_force(spark):
    documents = _documents(spark)
    rows = documents.collect()
    first: dict[bytes, int] = {}
    last = suffix_levels.LAST
    for r in rows:
        body = (r.text or "").encode()
        for i in range(len(body) - 49):
            own = last if r.doc_id is None else r.doc_id
            first[body[i : i + 50]] = min(first.get(body[i : i + 50], last), own)
    expected = Counter()
    for r in rows:
        body = (r.text or "").encode()
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - 49):
            if first[body[i : i + 50]] < (last if r.doc_id is None else r.doc_id):
                gone[i : i + 50] = True
        expected[(r.doc_id, bytes(b for b, g in zip(body, gone) if not g))] += 1
    found = suffix_levels.find_repeats(documents, removed="spans").collect()
    assert Counter((r.doc_id, suffix_levels.kept_bytes((r.text or "").encode(), r.spans)) for r in found) == expected
    clean = suffix_levels.without_repeats(documents)
    assert clean.columns == documents.columns and clean.count() == len(rows)


def test_batch_size_of_the_session_is_kept(spark):
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(size, None)
    try:
        spark.conf.set(size, "9m")
        text_arrays.small_batches(spark)
        assert spark.conf.get(size) == "9m"
        spark.conf.unset(size)
        text_arrays.small_batches(spark)
        assert spark.conf.get(size) == text_arrays.BATCH_BYTES
    finally:
        spark.conf.set(size, before) if before else spark.conf.unset(size)


def test_levels_stay_few_and_find_earlier_documents():
    rng, levels, seen = np.random.default_rng(1), suffix_levels.Levels(), {}
    for document in range(200):
        keys = rng.integers(0, 3000, 50).astype(np.uint64)
        found = levels.add(keys, np.full(50, document))
        assert found.tolist() == [k in seen for k in keys.tolist()]
        seen.update(dict.fromkeys(keys.tolist()))
    assert len(levels.levels) < 12


def test_packing_keeps_every_token_and_is_dense(spark):
    documents, definition = _documents(spark), read_tokenizer()
    rows = packing.pack(documents, definition, with_ids=True).collect()
    tokenizer = packing.Tokenizer.from_str(definition)
    expected = Counter((r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2) for r in documents.collect())
    single = Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.piece == 0 and r.doc_id != 41)
    assert single == Counter({k: n for k, n in expected.items() if k[0] != 41})
    long = [np.frombuffer(r.ids, "<u4") for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == 41]
    assert (41, *np.concatenate(long).tolist()) in expected and {len(p) for p in long[1:]} == {1024}
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= sum(r.length for r in rows) / 1024 + 2


def test_plan_fills_gaps_exactly():
    counts = np.zeros(11, np.int64)
    counts[[7, 3, 6, 2, 1]] = [5, 5, 2, 2, 4]
    sequences = [lengths for lengths, times in packing.plan(counts) for _ in range(times)]
    used = Counter(n for lengths in sequences for n in lengths)
    assert used == Counter({7: 5, 3: 5, 6: 2, 2: 2, 1: 4}) and all(sum(s) == 10 for s in sequences[:7])


def test_quality_measures_and_decision(spark):
    rng = random.Random(3)
    good = [(i, _text(rng, 40)) for i in range(40)]
    junk = [(100 + i, " ".join(w + "%%%" for w in _text(rng, 40).split())) for i in range(10)]
    odd = [(200, None), (201, ""), (202, "a b " * 40), (203, "one two\n \none two\none  two")]
    documents = spark.createDataFrame(good + junk + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(100, 0, 0), (None, 1, None)], "doc_id long, quality int, toxic int")
    ratios = quality.fit(documents, labels)
    rows = {r.doc_id: r for r in documents.select("doc_id", quality.quality(F.col("text"), ratios).alias("q")).select("doc_id", "q.*").collect()}
    assert all(rows[i].kept for i, _ in good) and not any(rows[i].kept for i, _ in junk)
    assert rows[200].n_words == 0 and rows[200].base_failed and rows[202].n_repeat_words == 80 and rows[203].n_dup_lines == 1
    assert not quality.fit(documents, labels.limit(0)).any()
    assert quality.keep_good(documents, labels).columns == documents.columns


def test_toxicity_is_learned_outside_the_held_out_fold(spark):
    rng = random.Random(9)
    toxic = {i: i % 5 == 0 for i in range(500)}
    texts = [(i, _text(rng, 30) + (f" grumf{rng.choice('abcdef')}k, sour grumf{rng.choice('xyz')}" if t else "")) for i, t in toxic.items()]
    documents = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in toxic.items()] + [(None, None, None)], "doc_id long, quality int, toxic int")
    score = toxicity.toxicity(F.col("text"), toxicity.fit(documents, labels))
    rows = documents.select("doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).collect()
    tested = [(r.score >= 0.5) == toxic.get(r.doc_id, False) for r in rows if r.held_out or r.doc_id >= 900]
    assert len(tested) > 50 and np.mean(tested) > 0.97 and all(0 <= r.score <= 1 for r in rows)
    plain = toxicity.fit(documents, labels.limit(0))
    assert documents.select(toxicity.toxicity(F.col("text"), plain)).count() == 502


def test_toxic_terms_are_learned_from_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_LABELLED", 300)
    rng = random.Random(11)
    # Made-up insults: each stands in about 20 of 3,000 texts, so in about 2 of the classifier's sample.
    insults = ["".join(rng.choice("bcdfgklmnprstvz") + rng.choice("aeiou") for _ in range(5)) for _ in range(30)]
    toxic = {i: i % 5 == 0 for i in range(3000)}
    rows = [(i, _text(rng, 30) + (f" {insults[i // 5 % 30]}" if t else "")) for i, t in toxic.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in toxic.items()], "doc_id long, quality int, toxic int")
    score = toxicity.toxicity(F.col("text"), toxicity.fit(documents, labels))
    rows = documents.where(toxicity.is_held_out(F.col("doc_id"))).select("doc_id", score.alias("score")).collect()
    assert np.mean([r.score >= 0.5 for r in rows if toxic[r.doc_id]]) > 0.97
    assert np.mean([r.score < 0.5 for r in rows if not toxic[r.doc_id]]) > 0.97


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style><script>'<p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='ad'>Buy this now, really, today.</div><article><h1>A &amp; B</h1><p>First  part,\nwith words.<br><p>Second <b>bold</b> part.</p>"
        "<p>No.</p></article><div id='comments'><p>I disagree, strongly, with all.</p></div><footer>&copy; us</footer></body></html>"
    )
    flat = "<body><div class='menu'><li><a>One</a></div><div><p>Some text, long enough.</p><p>More text, too.</p></div></body>"
    rows = [(page,), (flat,), (None,), ("",), ("<p>",), ("plain words",)]
    got = [r[0] for r in spark.createDataFrame(rows, "html string").select(tag_paths.extract(F.col("html"))).collect()]
    assert got[0] == "A & B\n\nFirst part, with words.\n\nSecond bold part.\n\nNo."
    assert got[1:] == ["Some text, long enough.\n\nMore text, too.", "", "", "", "plain words"]


def test_wrappers_named_after_other_parts_keep_the_article():
    story = "<p>The river rose, slowly, all night.</p><p>By noon, the bridge was gone.</p>"
    said = "The river rose, slowly, all night.\n\nBy noon, the bridge was gone."
    thread = "<div id='comments'><article class='comment'><p>I saw it, too.</p></article></div>"
    for name in ("with-sidebar", "no-comments", "has-header", "sidebar-left", "layout header"):
        assert tag_paths.main_text(f"<body><div class='{name}'><article>{story}</article>{thread}</div></body>") == said
        assert tag_paths.main_text(f"<body><div class='{name}'><div>{story}</div></div><div class='ad'>Buy, now.</div></body>") == said
    assert tag_paths.main_text(f"<body><form id='page'><nav><a href='/'>Home</a></nav><main>{story}</main></form></body>") == said
    longer = f"<article>{story}</article><div class='comment-list'>{'<article><p>No, it was not so.</p></article>' * 9}</div>"
    assert tag_paths.main_text(f"<body>{longer}</body>") == said


def test_archive_round_trip_and_lookup(spark, workdir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_RECORDS", 3)
    rows = [(i, f"https://www.h{i % 4}.example/p?{i}", f"<p>é {i % 7}</p>") for i in range(40)]
    rows += [(50, None, None), (51, "http://h1.example/p?1", ""), (52, "x", "<p>\r\n\r\n</p>")]
    rows += [(i, "http://same.example/", f"<p>{i}</p>") for i in range(60, 75)]  # one URL fills several blocks
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archive(pages, f"{workdir}/archive")
    found = {r.page_id: r for r in warc.find_captures(index, f"{workdir}/archive", pages.union(pages)).collect()}
    assert len(found) == len(rows) == warc.find_captures(index, f"{workdir}/archive", pages).count()
    for i, _, html in rows:
        same = min(j for j, _, other in rows if (other or "") == (html or ""))
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == same else ("revisit", same))
        assert found[i].payload_bytes == len((html or "").encode())
        assert i != same or found[i].payload == (html or "").encode()
    urls = spark.createDataFrame([(rows[1][1],), ("http://none.example/",), (rows[9][1],)], "url string")
    assert {r.page_id for r in warc.find_captures(index, f"{workdir}/archive", urls).collect()} == {1, 51, 9}
    none = warc.write_archive(pages.limit(0), f"{workdir}/none")
    assert none.count() == 0 == warc.find_captures(none, f"{workdir}/none", urls).count()
    twice = warc.write_archive(pages.where("page_id = 1").union(pages.where("page_id = 1")), f"{workdir}/twice")
    assert [r.record_type for r in warc.find_captures(twice, f"{workdir}/twice", urls).collect()] == ["response"] * 2


def test_pieces_round_trip_counts_and_chunks(spark):
    model = read_pieces()
    library = SentencePieceProcessor(model_proto=model)
    texts = ["a  b\n c é ", "the river, the stone", "", None, "x" * 300, "日本語 text 🙂", "word " * 200, " lead", "internationalization" * 30]
    texts += ["日本語" * 60, "🙂\t" * 50, " " * 170, "the river, the stone"]
    rows = [*enumerate(texts), (1, texts[1]), (6, texts[6]), (None, texts[6])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted((str(i), library.encode(t or "")) for i, t in rows)
    for chunk in (sentence_pieces.CHUNK, 100, 40):
        encoded = sentence_pieces.encode(documents, model, chunk)
        assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect()) == expected
        back = encoded.select("doc_id", sentence_pieces.decode(F.col("ids"), model).alias("t")).collect()
        assert sorted((str(r.doc_id), r.t) for r in back) == sorted((str(i), t or "") for i, t in rows)
    counts = documents.select("doc_id", token_count(F.col("text"), model).alias("n")).collect()
    assert sorted((str(r.doc_id), r.n) for r in counts) == sorted((i, len(ids)) for i, ids in expected)
    assert documents.limit(0).select(token_count(F.col("text"), model)).count() == 0


def test_encoded_documents_have_one_row_at_any_size(spark, workdir):
    library = SentencePieceProcessor(model_proto=read_pieces())
    texts = [_text(random.Random(1), 30_000), "short", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    documents.write.parquet(f"{workdir}/documents.parquet")
    assert len(texts[0]) > 3 * sentence_pieces.CHUNK
    got = {r.doc_id: (r.n_tokens, r.text_md5) for r in queries.encoded_texts(spark, workdir).collect()}
    assert got == {i: (len(library.encode(t or "")), hashlib.md5((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}
    counted = {r.doc_id: r.n_tokens for r in queries.token_counts(spark, workdir).collect()}
    assert counted == {i: n for i, (n, _) in got.items()}


def test_transfers_combine_associatively():
    rng = np.random.default_rng(2)
    a, b, c = rng.integers(-50, 0, (3, 5, 5)).astype(float)
    combine = sentence_pieces.combine
    assert (combine(combine(a, b), c) == combine(a, combine(b, c))).all()


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).round(3)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (2005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = permutation_index.nearest(table, table.where("vec_id % 50 = 0"), k=10).collect()
    exact = hit = 0
    for q in range(0, 1500, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        exact, hit = exact + 10, hit + len(set(best) & {r.vec_id for r in own})
    assert hit / exact >= 0.9 and len(found) == 300
    assert permutation_index.nearest(table.limit(0), table, k=3).count() == 0


def test_equal_vectors_score_alike_and_ids_rank_once(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(40, 64))
    for n in range(2, 40):
        file = permutation_index.pd.DataFrame({"vec_id": range(n), "embedding": [vectors[0]] * n, "order": [np.arange(4)] * n})
        query = permutation_index.pd.DataFrame({"query_id": [99], "order": [np.arange(4)], "vector": [vectors[1]]})
        found = permutation_index._closest(file, query, 4, 20)
        assert found.score.nunique() == 1 and found.vec_id.tolist() == list(range(min(n, 20)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, (vectors[0] * (1 + j / 100)).tolist()) for j in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = permutation_index.nearest(table, table.where("vec_id = 0")).collect()
    assert len(found) == len({r.vec_id for r in found}) == 20 and found[0].vec_id == 3


def test_operators_accept_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert jaccard.similar(none).count() == 0 and jaccard.keep_one_of_each(none).count() == 0
    assert suffix_levels.without_repeats(none).count() == 0 and packing.pack(none, read_tokenizer()).count() == 0
    assert quality.keep_good(none, labels).count() == 0 and toxicity.keep_civil(none, labels).count() == 0
    assert sentence_pieces.encode(none, read_pieces()).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, workdir):
    documents = _documents(spark)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    documents.write.parquet(f"{workdir}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == documents.columns
    packed = corpus_pipeline.run(spark, workdir)
    assert {0, 1, 2, 3, 4, 5} <= {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    tokenizer, tokens = packing.Tokenizer.from_str(read_tokenizer()), {}
    for r in packed.orderBy("doc_id", "start").collect():
        assert len(r.ids) == 4 * r.length
        tokens.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(tokenizer.decode(tokens[i][:-1], skip_special_tokens=False) == texts[i] for i in (0, 1, 3, 4, 5, 41))
