"""Packing tokenised documents into sequences of fixed capacity by best fit.

The work is bulk-synchronous. Pieces and gaps are kept sorted by length as runs of
equal length, so a sweep handles a whole run at once: pieces of one length go to
the successor run, the smallest gaps that hold them, as many as fit; the gaps
shrink, and the next sweep goes on with what is left. Lengths are bounded by the
capacity, so the runs are few however many documents there are. Which piece of a
run takes which place is settled by its rank, and all pieces take their places in
one distributed pass.
"""

from __future__ import annotations

import bisect
import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadwright.llm.storage import broadcast_if_small, stored

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file (``tokenizers`` JSON), run by tiktoken, which
    gives the same ids several times faster."""

    content: str

    @classmethod
    def read(cls, path: str) -> ByteLevelTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def tokens(self) -> dict[bytes, int]:
        """The bytes of every token but the special ones, with its id."""
        spec = json.loads(self.content)
        special = {t["content"] for t in spec["added_tokens"]}
        # printable bytes stand for themselves, the others for characters from 256 on
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}

    def encoder(self, *, special: bool) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids. With ``special``, the strings of special
        tokens in a text become those tokens, else they are plain text.

        Very long runs of white space are too much for tiktoken's splitting; such texts
        go through the slower ``tokenizers`` library.
        """
        import tiktoken

        known = {t["content"]: t["id"] for t in json.loads(self.content)["added_tokens"]} if special else {}
        fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=self.tokens(), special_tokens=known)

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
            except ValueError:
                return np.array(self._slow(special).encode(text, add_special_tokens=False).ids, np.uint32)

        return encode

    def _slow(self, special: bool):
        from tokenizers import Tokenizer

        slow = Tokenizer.from_str(self.content)
        slow.encode_special_tokens = not special
        return slow


def token_pieces(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, *, end_id: int, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` to each, and cut those longer than ``capacity``.

    Returns doc_id, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``ids_crc32`` of its little-endian 32-bit ids, and the ``ids`` when asked for. Only
    a document's first piece may be shorter than the capacity. A NULL text is empty
    and gives one piece with the end id. Repeated rows are packed each.
    """
    schema = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encoder(special=True)
        for batch in batches:
            rows, owners = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    part = ids[a:b]
                    rows.append((piece, a, b - a, zlib.crc32(part.tobytes()), *([part.astype("i4")] if with_ids else [])))
                    owners.append(row)
            columns = [pa.array(c) for c in zip(*rows)]
            columns[0] = columns[0].cast(pa.int32())
            ids = batch.column("doc_id").take(pa.array(owners))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 1 + len(columns)])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, {schema}")


@dataclass(frozen=True)
class Placement:
    """Pieces of one ``length`` with ranks from ``first_rank`` on: ``per_sequence`` of them
    go into each of ``sequences`` sequences from ``sequence_id`` on, at ``offset``."""

    length: int
    first_rank: int
    last_rank: int
    sequence_id: int
    offset: int
    per_sequence: int


def best_fit(runs: Iterable[tuple[int, int]], capacity: int) -> list[Placement]:
    """Match runs of pieces (length, count) to gaps, longest pieces first.

    Equals placing the pieces one by one, each in the smallest gap that holds it.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    free: list[int] = []  # the gaps' sizes in order
    placements, opened = [], 0

    def add(size: int, first: int, count: int) -> None:
        if size and count:
            if not gaps[size]:
                bisect.insort(free, size)
            gaps[size].append((first, count))

    for length, count in sorted(runs, reverse=True):
        rank = 0
        while rank < count:
            successor = bisect.bisect_left(free, length)
            if successor == len(free):
                needed = -(-(count - rank) // (capacity // length))
                add(capacity, opened, needed)
                opened += needed
                continue
            size = free[successor]
            first, available = gaps[size].pop()
            if not gaps[size]:
                free.pop(successor)
            per_sequence = min(size // length, count - rank)
            used = min(available, (count - rank) // per_sequence)
            placed = used * per_sequence
            placements.append(Placement(length, rank, rank + placed - 1, first, capacity - size, per_sequence))
            add(size, first + used, available - used)
            add(size - per_sequence * length, first, used)
            rank += placed
    return placements


def pack(pieces: DataFrame, capacity: int, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there.

    ``pieces`` needs the column ``length``, from 1 to ``capacity``; its other columns are
    kept. Sequences are filled from 0 without holes. An empty table stays empty.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    pieces = stored(pieces.withColumn("_part", F.spark_partition_id()), "pieces")
    counts = stored(pieces.groupBy("length", "_part").count(), "piece-counts")
    runs = counts.groupBy("length").agg(F.sum("count").alias("n")).collect()  # one row for each length
    placements = [
        (p.length, p.first_rank, p.last_rank, p.sequence_id, p.offset, p.per_sequence)
        for p in best_fit([(r["length"], r["n"]) for r in runs], capacity)
    ]
    places = stored(spark.createDataFrame(
        placements, "_length long, _first_rank long, _last_rank long, _sequence long, _offset long, _each long"
    ), "placements")

    # rank among all pieces of one length: those in earlier parts, then the order inside the part
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        F.col("length").alias("_l"), F.col("_part").alias("_p"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy("_part", "length").orderBy(F.lit(0))) - 1
    ranked = pieces.withColumn("_inside", inside).join(before, (F.col("length") == F.col("_l")) & (F.col("_part") == F.col("_p")))
    ranked = ranked.withColumn("_rank", F.col("_inside") + F.col("_before"))
    here = (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first_rank"), F.col("_last_rank"))
    place = F.col("_rank") - F.col("_first_rank")
    return ranked.join(broadcast_if_small(places, max_broadcast_rows), here).select(
        *columns,
        (F.col("_sequence") + F.floor(place / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + place % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )


def packed_sequences(docs: DataFrame, tokenizer: ByteLevelTokenizer, *, end_id: int, capacity: int) -> DataFrame:
    """The sequences themselves: ``sequence_id``, its ``ids`` (at most ``capacity``) and the
    ``doc_ids`` of its pieces in order."""
    placed = pack(token_pieces(docs, tokenizer, end_id=end_id, capacity=capacity, with_ids=True), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
