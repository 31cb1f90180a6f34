"""How the tokens of two tokenizers lie over each other in the same texts.

The ends of a text's tokens under either tokenizer are two sorted lists. Merging them
shows which tokens overlap, and where both tokenizers end a token at the same byte: these
places cut the text into groups that two models can be compared on. The merge is
divided by merge-path partitioning. A binary search on evenly spaced diagonals gives the
places where pieces of equal work begin, whatever the lengths of the texts, so each piece
is merged by itself; a group that crosses from one piece into the next is put together
from the common ends before it.

How often two tokens meet is counted over the corpus, by documents. The few pairs that
make up most of the links are looked up in a table of bounded size in every task; only
the others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.packing import ByteLevelTokenizer
from loadwright.llm.storage import in_portions, stored
from loadwright.llm.token_counts import TokenizerFile

#: Tokens of both sides in one piece of the merge.
PIECE_TOKENS = 1 << 16
#: Texts aligned at a time, and the bytes at which such a batch ends early.
BATCH_TEXTS, BATCH_BYTES = 256, 1 << 20
#: Most pairs in the table that every task looks frequent pairs up in.
FREQUENT_PAIRS = 500_000
#: The second id of a pair takes the lower bits; above both stands the text's row in its batch.
ID_BITS, PAIR_BITS = 32, 55


@dataclass(frozen=True)
class PieceTokenizer:
    """A sentencepiece model, which puts a space before the text."""

    model: TokenizerFile

    def encoder(self):
        """A function from texts to their ids, and the bytes of every id."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=self.model.content)
        size = model.get_piece_size()
        pieces = [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(size)))
        ]
        return (lambda texts: model.encode(texts, num_threads=1)), pieces


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int = PIECE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Cut the merge of two sorted lists into pieces of ``size`` elements: from and to
    where each takes part in ``a``, then in ``b``. Of equal elements, ``a``'s come first.

    All diagonals are searched at once: on the diagonal d, the number i of elements taken
    from ``a`` is the smallest for which a[i] would come after b[d - i - 1].
    """
    diagonals = np.minimum(np.arange(0, len(a) + len(b) + size, size), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        earlier = np.zeros(len(middle), bool)
        earlier[open_] = a[middle[open_]] <= b[(diagonals - middle - 1)[open_]]
        low, high = np.where(open_ & earlier, middle + 1, low), np.where(open_ & ~earlier, middle, high)
    cuts = list(zip(low.tolist(), (diagonals - low).tolist()))
    return [(i, k, j, m) for (i, j), (k, m) in zip(cuts, cuts[1:]) if (i, j) != (k, m)]


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens that overlap, as places in ``a`` and in ``b``, and the places in ``b`` whose
    ends are ends in ``a`` too. Both hold the ends of tokens that cover the same bytes."""
    firsts, seconds, common = [], [], []
    for i, k, j, m in merge_pieces(a, b, size):
        # a token of a overlaps the token of b that its last byte lies in
        firsts.append(np.arange(i, k))
        seconds.append(j + np.searchsorted(b[j:m], a[i:k], "left"))
        # and the other way round, unless both end there: that overlap is already known
        over = i + np.searchsorted(a[i:k], b[j:m], "right")
        both = (over > 0) & (a[over - 1] == b[j:m])  # the end before may stand in the piece before
        firsts.append(over[~both])
        seconds.append(np.arange(j, m)[~both])
        common.append(np.arange(j, m)[both])
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) if x else none for x in (firsts, seconds, common))


class Aligner:
    """Aligns texts under two tokenizers; made once in each task."""

    def __init__(self, first: ByteLevelTokenizer, second: PieceTokenizer):
        tokens = first.tokens()
        self.encode_a = first.encoder(special=False)
        self.encode_b, self.bytes_b = second.encoder()
        self.width_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.width_a[list(tokens.values())] = [len(t) for t in tokens]
        self.width_b = np.array([len(t) for t in self.bytes_b], np.int64)
        names = [str(i) for i in range(max(len(self.width_a), len(self.width_b)))]
        # an id, and what follows it: the next id of its group, the other side, or the next group
        self.names = {end: np.array([n + end for n in names], object) for end in (",", "|", ";")}

    def ids(self, text: str | None, second: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides; none where the second side does not spell the text."""
        spaced = " " + (text or "")
        if not text or b"".join(map(self.bytes_b.__getitem__, second)) != spaced.encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self.encode_a(spaced).astype(np.int64), np.array(second, np.int64)

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray | pa.Array]:
        """For each text the number of tokens, groups and links, its ``groups`` as text, and
        its distinct linked id ``pairs`` with how often it ``uses`` them."""
        both = [self.ids(t, ids) for t, ids in zip(texts, self.encode_b([t or "" for t in texts]))]
        a, b = (np.concatenate([x[side] for x in both]) for side in (0, 1))
        n_a, n_b = (np.array([len(x[side]) for x in both]) for side in (0, 1))
        # the texts stand one behind the other; both sides end together at the end of each
        first, second, common = overlaps(np.cumsum(self.width_a[a]), np.cumsum(self.width_b[b]))
        rows = np.arange(len(texts))
        row_a, row_b = np.repeat(rows, n_a), np.repeat(rows, n_b)
        n_groups = np.bincount(row_b[common], minlength=len(texts))
        n_links = np.bincount(row_a[first], minlength=len(texts))

        keys = np.sort(row_a[first] << PAIR_BITS | a[first] << ID_BITS | b[second])
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        offsets = pa.array(np.append(0, np.cumsum(np.bincount(keys[new] >> PAIR_BITS, minlength=len(texts)))).astype(np.int32))
        uses = np.diff(np.append(new, len(keys)))
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
            "groups": self.spell(a, b, first, second, common, np.cumsum(n_a + n_b)),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(keys[new] & (1 << PAIR_BITS) - 1)),
            "uses": pa.ListArray.from_arrays(offsets, pa.array(uses.astype(np.int32))),
        }

    def spell(self, a, b, first, second, common, text_ends) -> list[str]:
        """The ids of every group, ``a1,a2|b1;a3|b2,b3``, one string for each text."""
        last_b = np.zeros(len(b), bool)
        last_b[common] = True
        last_a = np.zeros(len(a), bool)
        # the last token of a group overlaps the group's last token on the other side
        ends = np.zeros(len(b), np.int64)
        np.maximum.at(ends, second, first)
        last_a[ends[common]] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        # ids of the other side that stand before a token: all of earlier groups, for b those of its own group too
        before_a = np.searchsorted(group_b, group_a, "left")
        before_b = np.searchsorted(group_a, group_b, "right")
        parts = np.empty(len(a) + len(b), object)
        parts[np.arange(len(a)) + before_a] = np.where(last_a, self.names["|"][a], self.names[","][a])
        parts[np.arange(len(b)) + before_b] = np.where(last_b, self.names[";"][b], self.names[","][b])
        parts = parts.tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *text_ends], text_ends)]


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, uses array<int>"


def aligned_texts(docs: DataFrame, first: ByteLevelTokenizer, second: PieceTokenizer) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text), read with a space before it.

    Returns doc_id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping
    tokens), ``groups`` (the ids of every group, as ``a1,a2|b1;a3|b2,b3``), ``pairs`` (the
    distinct linked ids, the first in the upper 32 bits) and ``uses`` (links of each pair).
    NULL and empty texts, and those that the second tokenizer changes, have no tokens.
    Repeated rows and NULL ids give a row each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in in_portions(batches, "text", BATCH_TEXTS, BATCH_BYTES):
            columns = aligner.align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values())],
                ["doc_id", *columns],
            )

    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {id_type}, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each pair is linked (``docs``), and whether no pair with the same
    first id is linked in more (``best``)."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")), "pair-counts")
    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("first")).agg(F.max("docs").alias("most"))
    best = F.col("docs") == F.col("most")
    return stored(counts.join(most, first == F.col("first")).select("pair", "docs", best.alias("best")), "pair-ranks")


def frequent_pairs(counts: DataFrame, most: int) -> tuple[int, DataFrame]:
    """The smallest power of two that at most ``most`` pairs reach, and those pairs."""
    power = F.floor(F.log2(F.col("docs"))).cast("int")
    classes = sorted(((r["power"], r["n"]) for r in counts.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    bound, taken = 1 << 62, 0
    for exponent, n in classes:
        taken += n
        if taken > most:
            break
        bound = 1 << exponent
    return bound, counts.where(F.col("docs") >= bound)


def weigh_links(aligned: DataFrame, most_frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace ``pairs`` and ``uses`` by what the corpus says about a row's links:
    ``n_best`` links are with the token that their first token meets in most rows, and
    ``count_sum`` adds up, over the links, in how many rows their pair is linked.

    ``aligned`` should be a stored table, as it is read several times.
    """
    spark, columns = aligned.sparkSession, [c for c in aligned.columns if c not in ("pairs", "uses")]
    counts = pair_counts(aligned)
    _, frequent = frequent_pairs(counts, most_frequent)
    table = frequent.orderBy("pair").toArrow()  # at most most_frequent rows
    shared = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "docs", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = shared.value
        for batch in batches:
            pairs, uses = batch.column("pairs"), batch.column("uses").flatten().to_numpy()
            rows, pair = pairs.value_parent_indices().to_numpy(), pairs.flatten().to_numpy()
            at = np.searchsorted(known, pair)
            found = np.zeros(len(pair), bool)
            inside = at < len(known)
            found[inside] = known[at[inside]] == pair[inside]
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            for total, weight in zip(sums, (best, docs)):
                np.add.at(total, rows[found], weight[at[found]] * uses[found].astype(np.int64))
            rest = pa.array(np.append(0, np.cumsum(np.bincount(rows[~found], minlength=len(batch)))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *map(pa.array, sums),
                 pa.ListArray.from_arrays(rest, pa.array(pair[~found])), pa.ListArray.from_arrays(rest, pa.array(uses[~found]))],
                [*columns, "n_best", "count_sum", "pairs", "uses"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*columns).schema)
    looked_up = aligned.select(*columns, "pairs", "uses").mapInArrow(look_up, f"{kept}, n_best long, count_sum long, pairs array<long>, uses array<int>")
    looked_up = stored(looked_up.withColumn("_row", F.monotonically_increasing_id()), "looked-up-links")
    rare = looked_up.select("_row", F.explode(F.arrays_zip("pairs", "uses")).alias("link")).select("_row", "link.*")
    rare = rare.join(counts, F.col("pairs") == F.col("pair")).groupBy("_row").agg(
        F.sum(F.col("best").cast("long") * F.col("uses")).alias("_best"), F.sum(F.col("docs") * F.col("uses")).alias("_sum")
    )
    with_rare = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return looked_up.join(rare, "_row", "left").select(*columns, with_rare("n_best", "_best"), with_rare("count_sum", "_sum"))
