"""Tokenizer alignment against a walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import alignment, packing, queries
from loadwright.llm.token_counts import TokenizerFile


def _token_bytes():
    """Reference encoders, each giving ids and the bytes of every token."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    spelled = {i: t for t, i in packing.ByteLevelTokenizer.read(path).tokens().items()}
    first = Tokenizer.from_file(path)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def of_piece(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    return (
        lambda text: [(i, spelled[i]) for i in first.encode(text, add_special_tokens=False).ids],
        lambda text: [(i, of_piece(i)) for i in second.encode(text)],
    )


def _walk(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[list[tuple[list[int], list[int]]], Counter]:
    """Groups and links, one token after the other."""
    groups, links, i, j, end_a, end_b = [([a[0][0]], [b[0][0]])], Counter(), 0, 0, len(a[0][1]), len(b[0][1])
    while True:
        links[a[i][0], b[j][0]] += 1
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b:
            if i + 1 == len(a):
                return groups, links
            groups.append(([], []))
        if step_a:
            i += 1
            end_a += len(a[i][1])
            groups[-1][0].append(a[i][0])
        if step_b:
            j += 1
            end_b += len(b[j][1])
            groups[-1][1].append(b[j][0])


def test_alignment_of_odd_texts(spark, corpus_rows, corpus_dir, empty_dir):
    encode_a, encode_b = _token_bytes()
    walked = []
    for doc, text in corpus_rows:
        a, b = encode_a(" " + (text or "")), encode_b(text or "")
        same = text and b"".join(t for _, t in b) == (" " + text).encode() == b"".join(t for _, t in a)
        walked.append((doc, len(a), len(b), *_walk(a, b)) if same else (doc, 0, 0, [], Counter()))
    docs = Counter(pair for *_, links in walked for pair in links)
    most = {a: max(n for (x, _), n in docs.items() if x == a) for a, _ in docs}
    wanted = Counter()
    for doc, n_a, n_b, groups, links in walked:
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        best = sum(n for (a, b), n in links.items() if docs[a, b] == most[a])
        wanted[
            doc, n_a, n_b, len(groups), links.total(), best, sum(n * docs[pair] for pair, n in links.items()),
            hashlib.sha256(spelled.encode()).hexdigest() if groups else "",
        ] += 1
    assert Counter(map(tuple, queries.align_tokenizers(spark, corpus_dir).collect())) == wanted
    assert queries.align_tokenizers(spark, empty_dir).count() == 0


def test_rare_pairs_are_weighed_like_frequent_ones(spark, corpus_dir):
    folder = os.environ["TOKENIZER_DIR"]
    first = packing.ByteLevelTokenizer.read(os.path.join(folder, "byte_bpe_50k.json"))
    second = alignment.PieceTokenizer(TokenizerFile.read(os.path.join(folder, "piece_bpe_32k.model")))
    aligned = alignment.aligned_texts(spark.read.parquet(f"{corpus_dir}/documents.parquet"), first, second).drop("groups")
    few, none, every = (Counter(map(tuple, alignment.weigh_links(aligned, n).collect())) for n in (50, 0, 1_000_000))
    assert few == none == every


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1), st.lists(st.integers(1, 4), min_size=1), st.integers(1, 9))
def test_pieces_do_not_change_the_overlaps(a, b, size):
    a, b = a + [max(0, sum(b) - sum(a))], b + [max(0, sum(a) - sum(b))]
    a, b = (np.cumsum([n for n in x if n]) for x in (a, b))
    pieces = alignment.merge_pieces(a, b, size)
    assert all(k - i + m - j == size for i, k, j, m in pieces[:-1])
    inside = lambda ends, place: (ends[place - 1] if place else 0, ends[place])
    links = {(i, j) for i in range(len(a)) for j in range(len(b)) if max(inside(a, i)[0], inside(b, j)[0]) < min(a[i], b[j])}
    first, second, common = alignment.overlaps(a, b, size)
    assert sorted(zip(first.tolist(), second.tolist())) == sorted(links)
    assert [b[j] for j in common] == sorted(set(a.tolist()) & set(b.tolist()))
