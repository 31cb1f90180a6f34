"""Corpus operators against plain Python versions, on small made-up texts."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadwright.llm import language_model, licenses, near_duplicates, packing, repeated_passages, toxicity, url_rules, vector_search
from loadwright.llm.decontamination import judge_contamination
from loadwright.llm.token_counts import TokenizerFile, token_counts
from tests.llm import brute_force

PHRASES = licenses.PHRASES


def _texts() -> list[tuple[int, str | None]]:
    """Random words with copies, near copies, shared passages and odd texts."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "É é K", "a" * 300, "a" * 200, "x " * 400, "mit LICENSE mit license", "MIT\nLicense, Apache License"]
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.randint(3, 150))
        texts.append(" ".join(words))
        texts.append(" ".join(words))
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(" ".join(words[: len(words) // 2]) + " " + passage + " General Public License")
    return [(i * 3 % 1000, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    odd = [(i, t, "x", 1, b"y") for i, t in rows]
    return spark.createDataFrame(odd, "doc_id long, text string, words string, count int, kept binary").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_near_duplicate_classes(rows, docs, nothing):
    got = near_duplicates.near_duplicate_classes(docs, shingle_words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force.duplicate_classes(rows, 4, 85)
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_repeated_passages(rows, docs, nothing):
    got = repeated_passages.remove_repeated(docs, length=50).withColumn("digest", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.digest) for r in got} == brute_force.without_repeats(rows, 50)
    assert repeated_passages.remove_repeated(nothing).count() == 0


@pytest.mark.parametrize("length", [16, 33, 50, 150])
def test_repeated_passages_of_other_lengths(spark, length):
    draw = random.Random(length)
    noise = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(0, 60)))
    shared = [noise() * 4 for _ in range(3)] + ["".join(draw.choices("xyz", k=length + more)) for more in (-1, 0, 1, 9)]
    rows = [(i, noise() + draw.choice(shared) + noise() + draw.choice(shared) + noise()) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = repeated_passages.remove_repeated(docs, length=length).withColumn("digest", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.digest) for r in got} == brute_force.without_repeats(rows, length)


def test_short_common_strings_are_no_candidates(spark):
    draw = random.Random(5)
    phrase = "this phrase is often used"
    texts = ["".join(draw.choices("abcdefgh", k=40)) + phrase + "".join(draw.choices("abcdefgh", k=40)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", F.encode("text", "UTF-8").alias("text"))
    assert not repeated_passages._repeated_anchor_filter(docs, 50).any()
    assert repeated_passages._repeated_anchor_filter(docs, len(phrase)).any()


def test_recent_hashes_are_never_taken_for_known():
    recent, seen = repeated_passages._Recent(), set()
    draw = np.random.default_rng(3)
    pool = np.append(draw.integers(0, 2**64, 500, np.uint64), [np.uint64(0), ~np.uint64(0)])
    for _ in range(20):
        some = np.unique(draw.choice(pool, 60))
        new = recent.add(some)
        assert all(new[[h not in seen for h in some.tolist()]])
        seen.update(some.tolist())
    assert recent.add(some).sum() == 0


def test_whole_characters_stay(spark):
    shared = "é" * 40
    docs = spark.createDataFrame([(1, "x" + shared), (2, "yy" + shared + "z")], "doc_id long, text string")
    kept = repeated_passages.remove_repeated(docs, length=51, whole_characters=True).where("doc_id = 2").first()["kept"]
    assert kept.decode() == "yyz"


def test_benchmark_passages(spark, rows, docs, nothing):
    items = [(1, rows[20][1]), (2, "one"), (3, None), (4, "!!"), (5, rows[14][1]), (5, rows[14][1]), (6, "never seen words here")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = judge_contamination(docs, bench, window_words=10).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == brute_force.contamination(rows, items, 10)
    assert judge_contamination(nothing, bench).count() == 0
    assert judge_contamination(docs, bench.where("false")).where("n_hit > 0").count() == 0


def test_license_phrases(spark, rows, docs, nothing):
    templates = licenses.license_templates(spark)
    for r in licenses.label_licenses(docs, templates).collect():
        places = brute_force.phrase_places(dict(rows)[r.doc_id], PHRASES)
        first, last = (places[0][0], places[-1][0]) if places else (None, None)
        assert (r.n_base, r.first_word, r.last_word) == (len(places), first, last)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert licenses.label_licenses(nothing, templates).count() == 0


def test_changed_license_notice_is_found(spark):
    notice = licenses.NOTICES[0][0].replace("any person", "every single person")
    docs = spark.createDataFrame([(1, "some words " + notice + " and more"), (2, "free of charge")], "doc_id long, text string")
    got = {r.doc_id: (r.base_labels, r.labels) for r in licenses.label_licenses(docs, licenses.license_templates(spark)).collect()}
    assert got == {1: ("", "mit"), 2: ("", "")}


def test_neighbouring_changed_notices_are_found(spark):
    line = "this work is licensed under creative commons attribution\n"
    docs = spark.createDataFrame([(n, line * n) for n in (1, 2, 5, 40)], "doc_id long, text string")
    templates = licenses.license_templates(spark)
    assert {r.doc_id: r.labels for r in licenses.label_licenses(docs, templates).collect()} == dict.fromkeys((1, 2, 5, 40), "cc")
    spans = sorted((r.first_word, r.last_word) for r in licenses.license_spans(docs.where("doc_id = 40"), templates).collect())
    assert len(spans) > 10 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_license_labels_need_the_words_of_a_notice_in_order(spark):
    whole, label = licenses.NOTICES[1]
    words = whole.split()
    shuffled = " ".join(" ".join(words[i : i + 2]) for i in range(len(words) - 2, -1, -2))
    texts = {
        "": ["the license " * n for n in (10, 14, 20, 40, 5000)] + [shuffled, " ".join(words[:10])],
        label: [whole, whole + " " + whole, " ".join(words[3:]), (whole + "\n") * 300, "the license " * 30 + whole, whole.replace("this file", "any of these files")],
    }
    rows = [(i, t, l) for i, (t, l) in enumerate((t, l) for l, some in texts.items() for t in some)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    templates = licenses.license_templates(spark).where("NOT exact")
    got = {r.doc_id: r.labels for r in licenses.label_licenses(docs, templates).collect()}
    assert got == {i: wanted for i, _, wanted in rows}
    spans = licenses.license_spans(docs.where(F.col("text").startswith(whole + "\n")), templates).where(F.col("template") == whole)
    assert sorted(r.first_word for r in spans.collect()) == [n * len(words) for n in range(300)]


def test_long_license_templates(spark):
    draw = random.Random(5)
    words = draw.choices([f"w{i}" for i in range(60)], k=200)
    changed = [w for i, w in enumerate(words) if i % 20]
    docs = spark.createDataFrame([(1, "before " + " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[:100]))], "doc_id long, text string")
    for exact, wanted in ((True, {1: 1.0}), (False, {1: 1.0, 2: 0.9})):
        templates = spark.createDataFrame([(" ".join(words), "long", exact)], "template string, label string, exact boolean")
        got = {r.doc_id: r.share for r in licenses.license_spans(docs, templates, max_shift=12).collect()}
        assert got == pytest.approx(wanted, abs=0.02)


def test_language_model_counts_and_order(spark, rows, docs, nothing):
    trains = lambda doc: doc % 2 == 0
    got = language_model.score_texts(docs.withColumn("trains", F.col("doc_id") % 2 == 0), frequent_words=20).collect()
    wanted = brute_force.unigram_scores(rows, trains)
    for r in got:
        tokens, known, total, score = wanted[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, total)
        assert r.base_score == pytest.approx(score) and r.score < 0
    likely = spark.createDataFrame([(1, "abc abd abe abc", True), (2, "abc abd", False), (3, "zqx wvk", False)], "doc_id long, text string, trains boolean")
    scores = {r.doc_id: r.score for r in language_model.score_texts(likely).collect()}
    assert scores[2] > scores[3]
    assert language_model.score_texts(nothing.withColumn("trains", F.lit(True))).count() == 0


def test_language_model_counts_every_context(spark, rows, docs):
    trained = docs.withColumn("trains", F.col("doc_id") % 2 == 0)
    lengths = (0, 1, 2, 3, 5, None)
    wanted = brute_force.followers(rows, lambda doc: doc % 2 == 0, lengths)
    situations = language_model.count_situations(trained)
    assert len(language_model.ORDERS) == len(lengths)
    for length in lengths:
        got = language_model.followers(situations, length).collect()
        counts = sorted((n, r.next) for r in got if (n := int(struct.unpack("<9f", r.counts)[0])))
        assert counts == sorted((n, following) for (_, following), n in wanted[length].items())
        # the counts of a row add up to all that followed its context
        totals = Counter()
        for r in got:
            totals[r.context] += struct.unpack("<9f", r.counts)[0]
        assert all(sum(struct.unpack("<9f", r.counts)) == totals[r.context] for r in got)


def test_language_model_scores_do_not_depend_on_table_sizes(docs):
    trained = docs.withColumn("trains", F.col("doc_id") % 2 == 0)
    few, many = (
        {r.doc_id: r.score for r in language_model.score_texts(trained, frequent_words=n, frequent_situations=n).collect()} for n in (20, 100_000)
    )
    assert few == pytest.approx(many, rel=0.01)


def test_language_model_reads_words_in_order(spark):
    text = "red fox runs over blue hills"
    shuffled = "hills over red blue runs fox"
    docs = spark.createDataFrame([(i, text, True) for i in range(20)] + [(20, text, False), (21, shuffled, False)], "doc_id long, text string, trains boolean")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    assert scores[20] > scores[21] + 1


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("com", "/fr/", "block"), ("a.com", "/", "block")]
    urls = [None, "", "no scheme", "http://", "http://A.org/xy?z", "http://b.a.org/x", "http://ba.org/x", "http://a.com/fr/1#t", "http://org", "ftp://c.com/f?r/"]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    known = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, known).collect()}
    assert got == {i: brute_force.url_verdict(u, rules, "allow") for i, u in enumerate(urls * 2)}
    assert {r.verdict for r in url_rules.judge_urls(pages, known.where("false")).collect()} == {"allow"}


def test_vector_search(spark):
    draw = random.Random(3)
    vectors = [(i, [draw.uniform(-1, 1) for _ in range(5)]) for i in range(150)] + [(i, [0.5] * 5) for i in range(150, 200)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").where(vector_search.usable(F.col("embedding")))
    stored = [(r.vec_id, r.embedding) for r in frame.collect()]
    got = vector_search.top_k(frame.select("vec_id", vector_search.quantise(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0, 7)
    wanted = brute_force.nearest(stored, lambda i: i % 20 == 0, 7)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.collect()} == wanted


def test_packing(rows, docs, nothing):
    from tokenizers import Tokenizer

    path, capacity = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64
    tokenizer, reference = packing.ByteLevelTokenizer.read(path), Tokenizer.from_file(path)
    pieces = packing.pack(packing.token_pieces(docs, tokenizer, end_id=2, capacity=capacity), capacity).collect()
    wanted = {}
    for doc, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        first = (len(ids) - 1) % capacity + 1
        cuts = [0, *range(first, len(ids), capacity), len(ids)]
        wanted |= {(doc, p): (a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b]))) for p, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in pieces} == wanted
    end = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= capacity and len(end) <= 1.05 * sum(end.values()) / capacity + 1
    assert packing.pack(packing.token_pieces(nothing, tokenizer, end_id=2, capacity=capacity), capacity).count() == 0


def test_best_fit_equals_one_by_one():
    draw = random.Random(5)
    lengths = sorted((draw.randint(1, 50) for _ in range(400)), reverse=True)
    gaps: list[int] = []
    for length in lengths:
        fit = min((g for g in gaps if g >= length), default=None)
        if fit is None:
            gaps.append(50 - length)
        else:
            gaps[gaps.index(fit)] -= length
    placements = packing.best_fit([(n, lengths.count(n)) for n in set(lengths)], 50)
    used = {p.sequence_id + i for p in placements for i in range((p.last_rank - p.first_rank + 1) // p.per_sequence)}
    assert len(used) == len(gaps)


def test_token_counts_and_cache(spark, rows, docs, ws):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer, reference = TokenizerFile.read(path), sentencepiece.SentencePieceProcessor(model_file=path)
    cache = ws.path("token_cache")
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, tokenizer, cache).collect()}
        assert got == {i: (len((t or "").encode()), len(reference.encode(t or ""))) for i, t in rows}
        assert spark.read.parquet(f"{cache}/{tokenizer.version}").count() == len({t or "" for _, t in rows})


def test_toxicity_learns_disguised_terms(spark):
    # made-up insults
    clean = ["the cat sat here", "you are a plain thing", "what a day today", "plainly nice words"] * 20
    toxic = ["you are a zworp", "what a zworp thing", "plainly a zworp today"] * 20
    examples = spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic] + [(None, 0), ("x", None)], "text string, toxic int")
    model = toxicity.learn_toxicity(examples)
    texts = ["that ZW0RP again", "that zwоrp again", "the cat sat", None, ""]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert min(scores[0], scores[1]) > 0.5 > max(scores[2], scores[3], scores[4])
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(examples.where("false"))).count() == 5


def test_terms_of_many_texts_come_in_small_batches():
    # made-up texts of different words
    texts = [" ".join(f"w{i}x{j}" for j in range(10)) for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"text": [*texts, None], "toxic": [i % 2 for i in range(2001)]})
    found = list(toxicity.term_rows(iter([batch]), lambda text: set((text or "").split())))
    assert max(map(len, found)) <= 10 * toxicity.TEXTS_AT_A_TIME
    terms = {(t, label) for b in found for t, label in zip(*(b.column(c).to_pylist() for c in ("term", "toxic")))}
    assert terms == {(w, i % 2) for i, text in enumerate(texts) for w in text.split()}


class _FixedScores:
    def scores(self, texts):
        return np.array([float(t) for t in texts])


def test_pipeline_drops_what_counts_as_toxic(spark, small_dir, monkeypatch):
    monkeypatch.setattr(toxicity, "learn_from_labels", lambda docs, labels: _FixedScores())
    docs = spark.createDataFrame([(1, "0.1"), (2, "0.4"), (3, "0.9")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.reject_toxic(spark, docs, small_dir).collect()] == [1]


def test_pipeline_drops_short_benchmark_items(spark, ws):
    tables = ws.path("tables")
    spark.createDataFrame([(1, "what is the capital of france")], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Asked: what is the capital of France?"), (2, "the capital of france")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.reject_benchmark_passages(spark, docs, tables).collect()] == [2]
