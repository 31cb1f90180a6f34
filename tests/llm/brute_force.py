"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BETWEEN_SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def alphanumeric_words(text):
    return ALPHANUMERIC.findall((text or "").translate(LOWER))


def spaced_words(text):
    return BETWEEN_SPACES.findall((text or "").translate(LOWER))


def phrase_places(text, phrases):
    """(place, label) of every exact phrase."""
    words = alphanumeric_words(text)
    split = [(p.split(), label) for p, label in phrases]
    return sorted((i, label) for p, label in split for i in range(len(words)) if words[i : i + len(p)] == p)


def contamination(docs, items, width):
    """doc_id -> (words, hit words, sorted ids of occurring items)."""
    windows = defaultdict(set)
    for item, text in items:
        words = alphanumeric_words(text)
        for i in range(max(len(words) - width + 1, 1) if words else 0):
            windows[tuple(words[i : i + width])].add(item)
    out = {}
    for doc, text in docs:
        words, hit, found = alphanumeric_words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                owners = windows.get(tuple(words[i : i + length]))
                if owners:
                    hit.update(range(i, i + length))
                    found |= owners
        out[doc] = (len(words), len(hit), sorted(map(str, found)))
    return out


def without_repeats(docs, length):
    """doc_id -> (bytes, removed, cuts, digest of the rest)."""
    first = {}
    data = {doc: (text or "").encode() for doc, text in docs}
    for doc in sorted(data):
        for i in range(len(data[doc]) - length + 1):
            first.setdefault(data[doc][i : i + length], doc)
    out = {}
    for doc, raw in data.items():
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if first[raw[i : i + length]] < doc:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        cuts = len(re.findall(rb"\x01+", bytes(gone)))
        out[doc] = (len(raw), sum(gone), cuts, hashlib.sha256(kept).hexdigest())
    return out


def duplicate_classes(docs, shingle_words, percent):
    """doc_id -> (shingles, smallest id reachable over links)."""
    sets = {}
    for doc, text in docs:
        words = spaced_words(text)
        count = max(len(words) - shingle_words + 1, 1) if words else 0
        sets[doc] = {tuple(words[i : i + shingle_words]) for i in range(count)}
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    order = sorted(sets)
    for i, a in enumerate(order):
        for b in order[i + 1 :]:
            if sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


def unigram_scores(docs, trains):
    """doc_id -> (tokens, known tokens, training tokens, log10 score)."""
    tokens = {doc: [*spaced_words(text), None] for doc, text in docs}
    counts = Counter(t for doc in tokens if trains(doc) for t in tokens[doc])
    n, v = sum(counts.values()), len(counts)
    return {
        doc: (len(own), sum(counts[t] > 0 for t in own), n, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        for doc, own in tokens.items()
    }


def followers(docs, trains, lengths):
    """For each length of context (None: the word so far), how often each byte followed each
    context in the training texts."""
    counts = {length: Counter() for length in lengths}
    for doc, text in docs:
        if not trains(doc):
            continue
        data = b" " * 8 + "".join(w + " " for w in [*spaced_words(text), ""]).encode()
        for i in range(8, len(data)):
            for length in lengths:
                start = data.rindex(b" ", 0, i) + 1 if length is None else i - length
                counts[length][data[start:i], data[i]] += 1
    return counts


def checksum_fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def nearest(vectors, is_query, k, scale=64):
    """(query, rank) -> (vector id, score)."""
    whole = {i: [math.floor(x * scale) for x in v] for i, v in vectors}
    out = {}
    for q in filter(is_query, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def url_verdict(url, rules, default):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.translate(LOWER)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, default)))
