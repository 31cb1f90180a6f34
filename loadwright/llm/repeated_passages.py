"""Repeated passages of texts, found by grouping suffixes in ever smaller groups.

Two suffixes matter to each other only if their first ``length`` bytes are equal, so they
are grouped by these alone, in passes, and suffixes that are alone in their group drop out
after each pass. What is left in the end are exactly the passages that repeat. Which ones
do does not depend on the order of the suffixes, so none are sorted by their bytes.

The first pass groups a suffix by its anchor: the short string with the smallest hash among
those inside its first ``length`` bytes. Equal passages have equal anchors at equal
places, and neighbouring suffixes mostly share one, so that this pass needs one
record for a run of suffixes instead of one for each. Short strings also repeat by chance,
the more the more text there is, so an anchor counts together with the bytes before or after it,
as many as every passage around it holds on one side. The second pass groups by the text
around the anchor, where copies collapse into one record; the last one by a hash of the
passage itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.shingles import range_hashes, scramble
from loadwright.llm.storage import in_portions, stored

ANCHOR_BYTES = 16
#: Bits of the filter of repeated sides of anchors (32 MB). A fuller filter lets more records pass to
#: the second digit, where they are told apart; results do not depend on it.
FILTER_BITS = 28
CHUNK_BITS = 20
#: Slots for the contexts that a task has sent (32 MB).
RECENT_BITS = 22
#: Texts handled at a time, and the bytes at which such a portion ends early.
TEXTS_AT_A_TIME, BYTES_AT_A_TIME = 1024, 1 << 21
#: Suffixes that the last pass compares at a time; each takes about a hundred bytes there.
SUFFIXES_AT_A_TIME = 2_000_000
#: Anchors are handled in so many passes, each of which frees its disk before the next.
DIGIT_VALUES = 4


def _loads(data: np.ndarray, count: int) -> np.ndarray:
    """The eight bytes from each of the first ``count`` places on, as numbers."""
    return np.ndarray(count, "<u8", data, strides=(1,))


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes (eight or more) from every place on."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        hashes = (hashes ^ _loads(data[at:], count)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return scramble(hashes)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of ``width`` neighbouring values from every place on."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - (width - covered)], values[width - covered :]) if covered < width else values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of one text: their hashes, their places, and the first and last suffix that
    has each. Texts shorter than ``length`` have none."""
    if len(data) < length:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    width = min(ANCHOR_BYTES, length)
    hashes = _string_hashes(data, width)
    low = np.uint64(0xFFFFFFFF)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    places = (_window_minimum(ranked, length - width + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    last = np.concatenate([first[1:] - 1, [len(places) - 1]])
    return hashes[places[first]], places[first], first, last


def sides(data: np.ndarray, length: int, places: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of each anchor with the bytes before it and with those after it, whether a suffix
    needs the one or the other, and the last suffix that needs the bytes before. A passage of
    ``length`` bytes holds the side that its suffix needs, so equal passages have equal sides."""
    width = min(ANCHOR_BYTES, length)
    reach = (length - width) // 16 * 8
    loads, split = _loads(data, max(len(data) - 7, 0)), places - reach
    hashes = np.zeros((2, len(places)), np.uint64)
    for side, start in zip(hashes, (split, places)):
        for at in [*range(0, reach + width - 8, 8), reach + width - 8]:
            side ^= loads[np.clip(start + at, 0, len(loads) - 1)]
            side *= np.uint64(0x9E3779B97F4A7C15)
            side ^= side >> np.uint64(29)
    return *scramble(hashes), first <= split, last > split, split


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid else np.zeros(0, np.uint8)


def _repeated_anchor_filter(docs: DataFrame, length: int) -> np.ndarray:
    """First pass: a bit for every side of an anchor that two documents have."""

    def found_in(data: np.ndarray) -> np.ndarray:
        before, after, needs_before, needs_after, _ = sides(data, length, *anchors(data, length)[1:])
        return np.unique(np.concatenate([before[needs_before], after[needs_after]]))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "text", TEXTS_AT_A_TIME, BYTES_AT_A_TIME):
            ids = batch.column("doc_id").to_numpy()
            found = [found_in(_bytes(text)) for text in batch.column("text")]
            hashes, owner = np.concatenate(found), np.repeat(ids, [len(f) for f in found])
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            edge = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
            last = np.concatenate([edge[1:] - 1, [len(hashes) - 1]]) if len(hashes) else edge
            yield pa.RecordBatch.from_arrays([pa.array(hashes[edge].view(np.int64)), pa.array(owner[edge]), pa.array(owner[last])], ["anchor", "a", "b"])

    pairs = docs.mapInArrow(emit, "anchor long, a long, b long").groupBy("anchor").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    place = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    places = stored(pairs.where("a < b").select(place.alias("place")).distinct(), "repeated-anchors")

    def mark(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << CHUNK_BITS, np.uint8)
        bits[table.column("place").to_numpy() & ((1 << CHUNK_BITS) - 1)] = 1
        return pa.table({"chunk": table.column("chunk").slice(0, 1), "bits": [zlib.compress(np.packbits(bits), 1)]})

    chunks = places.withColumn("chunk", F.shiftright("place", CHUNK_BITS)).groupBy("chunk").applyInArrow(mark, "chunk long, bits binary")
    filter_ = np.zeros((1 << (FILTER_BITS - CHUNK_BITS), 1 << (CHUNK_BITS - 3)), np.uint8)
    for row in chunks.toLocalIterator():
        filter_[row["chunk"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return filter_.ravel()


class _Recent:
    """Remembers hashes in a table of fixed size, where a newer one takes the slot of an
    older one. It may forget a hash, but never takes a new one for known."""

    def __init__(self) -> None:
        self.slots = np.zeros(1 << RECENT_BITS, np.uint64)
        self.slots[0] = ~np.uint64(0)  # zero belongs here, this value elsewhere

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Which of these distinct hashes are not remembered; all are from now on."""
        slot = (hashes >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        new = self.slots[slot] != hashes
        self.slots[slot] = hashes
        return new


def _owned_runs(contexts: list[np.ndarray], owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes whose passages have the same smallest owner: the context's number, the
    run's first byte and its end in the context, and that owner."""
    data = np.concatenate(contexts)
    sizes = np.array([len(c) for c in contexts])
    counts = sizes - length + 1
    context = np.repeat(np.arange(len(contexts)), counts)
    place = np.arange(len(context)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = _string_hashes(data, length)[np.repeat(np.cumsum(sizes) - sizes, counts) + place]
    order = np.argsort(hashes)
    ordered = hashes[order]
    begins = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    smallest = np.minimum.reduceat(owners[context[order]], np.flatnonzero(begins))
    first_owner = np.empty(len(order), np.int64)
    first_owner[order] = smallest[np.cumsum(begins) - 1]
    edge = np.flatnonzero(np.concatenate([[True], (first_owner[1:] != first_owner[:-1]) | (context[1:] != context[:-1])]))
    last = np.concatenate([edge[1:] - 1, [len(order) - 1]])
    return context[edge], place[edge], place[last] + length, first_owner[edge]


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Passages of at least ``length`` bytes that a document with a smaller id has too.

    ``docs`` has doc_id (long) and text. Returns doc_id, ``text_hash`` and ``spans``, an array
    of (first, end) byte places that may overlap. ``length`` is 16 bytes or more. Rows with a
    NULL id or text take no part.
    """
    key = F.xxhash64("text").alias("text_hash")
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", key, F.encode("text", "UTF-8").alias("text"))
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_anchor_filter(docs, length))

    def repeats(hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (repeated.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each context of a repeated anchor; the bytes of equal contexts are sent
        once by each task, or seldom again."""
        sent = _Recent()
        for batch in in_portions(batches, "text", TEXTS_AT_A_TIME, BYTES_AT_A_TIME):
            texts = [_bytes(text) for text in batch.column("text")]
            found = []
            for data in texts:
                hashes, places, first, last = anchors(data, length)
                before, after, needs_before, needs_after, split = sides(data, length, places, first, last)
                needs_before &= repeats(before)
                needs_after &= repeats(after)
                first = np.where(needs_before, first, np.maximum(first, split + 1))
                last = np.where(needs_after, last, np.minimum(last, split))
                kept = np.flatnonzero(needs_before | needs_after)
                first, end = first[kept], last[kept] + length
                found.append((hashes[kept], first, end, range_hashes(data, first, end) if len(kept) else hashes[:0]))
            row = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
            anchor, first, end, names = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
            new = np.zeros(len(row), bool)
            distinct, at = np.unique(names.astype(np.uint64), return_index=True)
            new[at[sent.add(distinct)]] = True
            raw = [data.tobytes() if len(f[0]) else b"" for data, f in zip(texts, found)]
            parts = [raw[r][i:j] if n else None for n, r, i, j in zip(new.tolist(), row.tolist(), first.tolist(), end.tolist())]
            ids = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_hash")]
            columns = [first.astype(np.int64), names.view(np.int64), anchor.view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [*ids, *map(pa.array, columns), pa.array(parts, pa.binary())], ["doc_id", "text_hash", "first", "context", "anchor", "bytes"]
            )

    schema = "doc_id long, text_hash long, first long, context long, anchor long, bytes binary"
    places = stored(docs.mapInArrow(contexts, schema), "passage-contexts")
    repeated.destroy()
    suffixes = places.agg(F.sum(F.octet_length("bytes") - (length - 1))).first()[0] or 0
    buckets = max(1, -(-suffixes // (SUFFIXES_AT_A_TIME * DIGIT_VALUES)))

    def resolve(table: pa.Table) -> pa.Table:
        """Last pass: suffixes of each context whose passage an older document has than the
        newest one with that context."""
        name, newest, owner = (table.column(c).to_numpy() for c in ("context", "newest", "owner"))
        context, first, end, oldest = _owned_runs([_bytes(v) for v in table.column("bytes")], owner, length)
        hit = oldest < newest[context]
        return pa.table({"context": name[context[hit]], "from": first[hit], "to": end[hit], "owner": oldest[hit]})

    digit, runs = F.pmod("anchor", F.lit(DIGIT_VALUES)), []
    for value in range(DIGIT_VALUES):
        distinct = places.where(digit == value).groupBy("context").agg(
            F.min("doc_id").alias("owner"), F.max("doc_id").alias("newest"), F.max("anchor").alias("anchor"), F.max("bytes").alias("bytes")
        )
        grouped = distinct.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"))
        runs.append(stored(grouped.applyInArrow(resolve, "context long, from long, to long, owner long"), "repeated-contexts"))
    runs = reduce(DataFrame.unionByName, runs)
    hits = places.select("doc_id", "text_hash", "first", "context").join(runs, "context").where("owner < doc_id")
    span = F.struct((F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("end"))
    return hits.groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("spans"))


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Keep characters of which only a part would go."""
    character = np.cumsum((data & 0xC0) != 0x80)
    kept = np.bincount(character, ~gone, len(data) + 1) > 0
    return gone & ~kept[character]


def remove_repeated(
    docs: DataFrame, *, length: int = 50, whole_characters: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Cut from every text the passages that a document with a smaller id has too.

    Every byte inside such a passage of ``length`` bytes goes; what repeats is judged on the
    texts as given. Returns one row for each input row: doc_id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate cuts) and ``kept`` (the bytes left). NULL texts are empty; rows with a
    NULL id keep their text. Repeats inside one text stay. ``whole_characters`` keeps characters
    that would be cut in two, so that ``kept`` is text again. Columns of ``docs`` named in ``carry``
    are returned too.
    """
    spans = stored(repeated_spans(docs, length), "repeated-spans")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"), *carry)
    joined = texts.join(spans, ["doc_id", "text_hash"], "left").select("doc_id", *carry, "text", "spans.first", "spans.end")
    carried = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *carry))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, first, end in zip(*(batch.column(c) for c in ("text", "first", "end"))):
                data = _bytes(text)
                if not first.is_valid:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, first.values.to_numpy(), 1)
                np.add.at(depth, end.values.to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                if whole_characters:
                    gone = _whole_characters(data, gone)
                cuts = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((len(data), int(gone.sum()), cuts, data[~gone].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            names = ["doc_id", *carry]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *columns], [*names, "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, f"{carried}, n_bytes long, n_removed long, n_spans long, kept binary")
