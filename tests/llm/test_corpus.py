"""Corpus operators against brute-force versions on small rows made up here."""

import hashlib
import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row, functions as F
from tokenizers import Tokenizer

from counterline.llm import fingerprint, language, metric_tree, mixing, packing, quality, recompression, simhash
from counterline.llm import suffixes, toxicity
from counterline.llm.textbytes import flatten

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _kept int"


def _corpus():
    """Invented words: copies, near copies, shared passages, periodic text, NULL, empty and long texts."""
    draw = np.random.default_rng(3)
    names = ["".join(draw.choice(list("abcdefgé"), draw.integers(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(draw.choice(names, n))
    shared = text(60)
    texts = [text(int(n)) for n in draw.integers(1, 120, 30)]
    texts += [texts[3], texts[3], texts[5] + " more", text(20) + "\n" + shared + " " + text(9), shared, "x " * 70, "ab" * 300,
              None, None, "", " \t\n", "word", text(6000), "A\x0bB   C", "x" * 5000, "日本語 " * 90]
    return [(i * 3, x, "en" if i % 5 else None, None if i % 7 == 0 else f"s{i % 3}", len(x or ""), "own", 1) for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _corpus()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _removed_words(rows, n):
    seen, out = set(), {}
    for doc, text in sorted((r[0], r[1] or "") for r in rows):
        found = WORD.findall(text.encode())
        gone = [False] * len(found)
        for i in range(len(found) - n + 1):
            window = tuple(found[i: i + n])
            if window in seen:
                gone[i: i + n] = [True] * n
            seen.add(window)
        out[doc] = (b" ".join(w for w, g in zip(found, gone, strict=True) if not g).decode(), len(found), sum(gone))
    return out


def test_repeated_words_go_except_where_they_came_first(documents, rows):
    found = recompression.without_repeats(documents)
    assert {r.doc_id: (r._kept, r._words, r._removed) for r in found.collect()} == _removed_words(rows, 20)
    assert recompression.remove_repeats(documents).columns == documents.columns


@pytest.mark.parametrize("crowded", [suffixes.CROWDED, 2, 0])
def test_repeated_bytes_go_everywhere(documents, rows, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    n, count, want = 200, Counter(), {}
    raw = {r[0]: (r[1] or "").encode() for r in rows}
    for text in raw.values():
        count.update(text[i: i + n] for i in range(len(text) - n + 1))
    for doc, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - n + 1):
            if count[text[i: i + n]] > 1:
                gone[i: i + n] = b"\1" * n
        want[doc] = (bytes(b for b, g in zip(text, gone, strict=True) if not g), len(text), [m.span() for m in re.finditer(b"\1+", gone)])
    found = suffixes.without_passages(documents).collect()
    assert {r.doc_id: (bytes(r._kept), r._bytes, [tuple(s) for s in r._removed]) for r in found} == want


def test_a_line_in_very_many_texts_does_not_meet_in_one_place(spark, monkeypatch):
    """Made-up texts: one common line, other letters around it everywhere."""
    monkeypatch.setattr(suffixes, "CROWDED", 200)
    draw = np.random.default_rng(4)
    around = lambda: "".join(draw.choice(list("abcdefghijklmnop"), 180))
    line = around()[:150]
    texts = spark.createDataFrame([(i, around() + line + around()) for i in range(1500)], "doc_id long, text string")
    met = suffixes.meeting_rows(texts).groupBy("key").agg({"text": "count"}).toPandas()
    assert met["count(text)"].max() <= 200
    assert suffixes.repeated_bytes(texts).count() == 0


def test_suffix_order_is_exact():
    draw = np.random.default_rng(5)
    for size in range(1, 90):
        text = draw.integers(97, 97 + size % 4 + 1, size).astype(np.uint8)
        raw = text.tobytes()
        assert suffixes.suffix_order(text, size + 8).tolist() == sorted(range(size), key=lambda i: raw[i:])


def test_near_duplicates_equal_all_pairs(documents, rows):
    prints = {}
    for doc, text, *_ in rows:
        found = WORD.findall((text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))))
        parts = [b" ".join(found[i: i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    found = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {d: (prints[d], group[d]) for d in prints}


@pytest.mark.parametrize("meet", [20_000, 1])
def test_close_fingerprints_are_linked_however_crowded(spark, monkeypatch, meet):
    monkeypatch.setattr(simhash, "MEET", meet)
    values = [0, 0b1111, 0b11111111, 1 << 40, (1 << 40) | (1 << 63), 0x0F0F0F0F0F0F0F0F]
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    links = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.near_links(prints).collect()}
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    reached = {0}
    for _ in values:
        reached |= {x for link in links if link & reached for x in link}
    assert reached == {v % 2**64 for v in values[:5]}


def test_packing_is_a_round_trip(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, found = Tokenizer.from_file(path), {}
    placed = packing.pack(documents, path, length=256, open_sequences=3).collect()
    for r in sorted(placed, key=lambda r: r.start):
        found[r.doc_id] = found.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert found == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows}
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(ends.values()) <= 256 and sum(n < 256 for n in ends.values()) == 1


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "GROUP", 90)
    monkeypatch.setattr(metric_tree, "PAGE", 16)
    draw = np.random.default_rng(2)
    vectors = {i: draw.integers(-9, 9, 6).tolist() if i % 9 else [1, 2] for i in range(300)}
    frame = spark.createDataFrame([*vectors.items(), (None, [1, 2]), (999, None)], "vec_id long, embedding array<long>")
    found = metric_tree.top_k(frame, frame.where("vec_id % 20 = 0"), 7).collect()
    pad = lambda v: np.array(v + [0] * (6 - len(v)))
    want = set()
    for q in range(0, 300, 20):
        scored = sorted((-int(pad(vectors[q]) @ pad(v)), i) for i, v in vectors.items() if i != q)[:7]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    assert {tuple(r) for r in found} == want


def test_fingerprints_add_up_and_ignore_order():
    make = lambda text: fingerprint.fingerprints(flatten(__import__("pyarrow").array([text])))
    a, b = make("one two three four\nfive"), make("six seven eight")
    assert (fingerprint.add(a, b) == make("six seven eight\none two three four\nfive")).all()
    assert (fingerprint.subtract(make("five\none two three four\nsix seven eight"), b) == a).all()
    assert fingerprint.likeness(a, a)[0] == 1 and fingerprint.likeness(a, make(""))[0] == 0


def test_edited_texts_take_from_the_next_document(documents, rows):
    ordered = sorted((r[0], r[1] or "") for r in rows)
    want = {}
    for i, (doc, text) in enumerate(ordered):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + ordered[(i + 1) % len(ordered)][1][:cut]
        want[doc] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    found = fingerprint.edit_likeness(documents.select("doc_id", "text")).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == want


def test_raking_meets_targets(spark):
    cells = spark.createDataFrame([("=a", "=x", "", 400), ("=a", "=y", "", 100), ("=b", "=x", "", 300), ("=b", "=y", "", 200)],
                                  "_in_source string, _in_lang string, _in_topic string, tokens long")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.6, "y": 0.4}}
    found = [(r._in_source, r._in_lang, r.tokens * r.weight, r.weight) for r in mixing.rake(cells, targets, 0.4).collect()]
    total = lambda at, name: sum(r[2] for r in found if r[at] == name)
    assert np.allclose([total(0, "=a"), total(0, "=b")], [200, 200], atol=0.1)
    assert np.allclose([total(1, "=x"), total(1, "=y")], [240, 160], atol=0.1) and max(r[3] for r in found) <= 1


@pytest.mark.parametrize("targets", [None, {"source": {"site0": 0.5, "site399": 0.5}}, {"source": {None: 0.25, "site7": 0.75}}])
def test_every_source_meets_its_own_target(spark, targets):
    # Made-up documents of ten words: 400 sources with 50 texts each, and one in 50 texts without a source.
    documents = spark.range(20_400).selectExpr(
        "id doc_id", "concat(repeat('word ', 9), id) text", "'en' lang",
        "if(id < 20000, concat('site', id % 400), null) source")
    found = mixing.sampling_probabilities(documents, targets).groupBy("source").agg(
        F.sum(F.col("_tokens") * F.col("_probability")).alias("expected"), F.sum("_tokens").alias("present"),
        F.sum(F.when(F.col("_sampled"), F.col("_tokens")).otherwise(0)).alias("drawn")).collect()
    expected = {r.source: r.expected for r in found}
    present = {r.source: r.present for r in found}
    share = targets["source"] if targets else {name: n ** mixing.TEMPER for name, n in present.items()}
    total = min(0.7 * sum(present.values()), sum(present[name] for name in share))
    low, high = 0.0, 1e9  # The level at which shares, cut off at what is there, add up to the total.
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(present[s], level * share[s]) for s in share) < total else (low, level)
    for name, tokens in expected.items():
        assert abs(tokens - min(present[name], high * share.get(name, 0))) <= 0.002 * present[name], name
    assert abs(sum(r.drawn for r in found) - total) < 0.05 * total + 1


def test_steps_keep_columns_named_like_their_own(spark):
    texts, labels = _labelled(spark)
    own = {"_kept": 1, "_topic": 2, "_quality": 3, "_tokens": 4, "_removed": 5, "_in_lang": 6}
    texts = texts.withColumns({name: F.lit(value) for name, value in own.items()})
    for step in (lambda d: quality.keep_good(d, labels), recompression.remove_repeats, mixing.sample_mix):
        kept = step(texts)
        assert kept.columns == texts.columns
        assert [r.asDict() for r in kept.select(*own).distinct().collect()] == [own]


def test_best_language_path_equals_trying_all():
    draw = np.random.default_rng(5)
    first = np.array([0, 5, 5, 6, 11])
    scores = draw.normal(size=(11, 3)).astype(np.float32)
    found = language._viterbi(scores, first, 1.5)
    for a, b in zip(first[:-1], first[1:], strict=True):
        value = lambda path: sum(scores[a + i, x] for i, x in enumerate(path)) - 1.5 * sum(
            x != y for x, y in zip(path[:-1], path[1:], strict=True))
        if b > a:
            assert np.isclose(value(found[a:b]), max(value(p) for p in itertools.product(range(3), repeat=b - a)))
    many = np.zeros((4, 300), np.float32)
    many[:2, 290], many[2:, 140] = 9, 9
    assert language._viterbi(many, np.array([0, 4]), 1.0).tolist() == [290, 290, 140, 140]


def _labelled(spark):
    """Made-up texts: insults and symbol noise mark the two labels, two invented languages differ in words."""
    draw = np.random.default_rng(8)
    words = {"xx": ["ba", "bo", "bi", "bax", "bup"], "yy": ["ka", "ko", "ki", "kax", "kup"]}
    rows, labels = [], []
    for i in range(400):
        lang, toxic, good = "xx" if i % 2 else "yy", int(i % 3 == 0), int(i % 5 > 1)
        text = [*draw.choice(words[lang], 30), *(["zounds"] if toxic else [])]
        rows.append((i, " ".join(w if good else w + "###" for w in text), lang, "s", 1, "own", 1))
        labels.append(Row(doc_id=i, quality=good, toxic=toxic if i % 50 else None))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels)


def test_classifiers_and_languages_hold_on_unseen_texts(spark, documents):
    texts, labels = _labelled(spark)
    learn, unseen = "doc_id < 300", texts.where("doc_id >= 300")
    for train, score, label in ((quality.train_quality, quality.quality_scores, "quality"),
                                (toxicity.train_toxicity, toxicity.toxicity_scores, "toxic")):
        model = train(texts, labels.where(learn))
        found = score(unseen, model).join(labels, "doc_id").where(f"{label} is not null").collect()
        assert np.mean([(r.score >= 0.5) == r[label] for r in found]) > 0.95
        odd = score(documents, model)
        assert odd.count() == documents.count() and odd.where("score between 0 and 1").count() == documents.count()
    model = language.train_language(texts.where(learn))
    assert language.predict_language(unseen, model).where("lang_pred = lang").count() == 100
    assert {r.lang_pred for r in language.predict_language(documents.where("text is null"), model).collect()} == {"und"}
    mixed = spark.createDataFrame([(1, "ba bo bi bax bup bo ba ka ko ki kax kup ko ka")], "doc_id long, text string")
    assert [(r.start, r.end, r.lang) for r in language.language_spans(mixed, model).orderBy("start").collect()] == [
        (0, 22, "xx"), (23, 45, "yy")]


def test_empty_tables_and_missing_ids(spark, documents):
    empty, lost = documents.limit(0), documents.selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars", "score", "_kept")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    steps = [lambda d: quality.keep_good(d, labels), simhash.keep_one_of_each, recompression.remove_repeats, mixing.sample_mix]
    for step in steps:
        assert step(empty).collect() == [] and step(empty).columns == documents.columns
        assert step(lost).count() <= lost.count()
    for step in (suffixes.without_passages, packing.piece_checksums, fingerprint.edit_likeness,
                 lambda d: language.predict_language(d, language.train_language(d))):
        assert step(empty).collect() == []
        assert step(lost).count() >= lost.count()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<long>")
    assert metric_tree.top_k(vectors, vectors, 3).collect() == []
