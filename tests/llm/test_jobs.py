"""Whole jobs over a small folder of tables with odd texts, repeated rows and a NULL id."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from loadwright.llm import licenses, queries
from loadwright.llm.token_counts import TokenizerFile, token_counts
from tests.llm import brute_force


def test_token_count_job(spark, corpus_dir, corpus_rows, empty_dir):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = {t: len(model.encode(t or "")) for t in {t for _, t in corpus_rows}}
    wanted = Counter((i, len((t or "").encode()), counts[t], counts[t] > 4096) for i, t in corpus_rows)
    got = queries.count_tokens(spark, corpus_dir).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert Counter(map(tuple, got.collect())) == wanted
    assert any(over for *_, over in wanted) and queries.count_tokens(spark, empty_dir).count() == 0


@pytest.mark.parametrize("max_listed", [0, 1000])
def test_token_cache_takes_only_new_texts(spark, ws, max_listed):
    tokenizer = TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    cache = ws.path(f"token_cache_{max_listed}")
    texts = ["one text", "another", "one text", None, ""]
    for known, distinct in ((texts, 3), ([*texts, "new", "new"], 4)):
        docs = spark.createDataFrame(list(enumerate(known)), "doc_id long, text string")
        assert token_counts(docs, tokenizer, cache, max_listed=max_listed).count() == len(known)
        assert spark.read.parquet(f"{cache}/{tokenizer.version}").count() == distinct


def test_license_job(spark, corpus_dir, corpus_rows, empty_dir):
    wanted = Counter()
    for doc, text in corpus_rows:
        places = brute_force.phrase_places(text, licenses.PHRASES)
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        wanted[doc, len(brute_force.alphanumeric_words(text)), len(places), *ends] += 1
    got = queries.scan_licenses(spark, corpus_dir)
    assert Counter(map(tuple, got.select("doc_id", "n_words", "n_base", "first_word", "last_word").collect())) == wanted
    assert queries.scan_licenses(spark, empty_dir).count() == 0
