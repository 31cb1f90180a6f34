"""Classes of near-duplicate texts by an exact Jaccard join with a token-group matrix.

Two texts are linked when their sets of word shingles overlap enough. Linked texts share
a shingle among the first few of each set, taken in one order for all texts (its prefix;
rare shingles first). The place of a shared shingle bounds what two texts can have in
common: nothing before the first one, and at most what follows it. Texts are gathered in
groups: each is compared with one text that shares most of its prefix, and those that are
linked form a group. A matrix then keeps the union of prefix shingles for each group, with
the sizes of its texts. Only groups whose union leaves a text enough in common are opened and
their members compared. Copies and members of one group are never compared pair by pair,
however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadwright.llm.shingles import shingle_sets
from loadwright.llm.storage import broadcast_if_small, stored
from loadwright.operators.graph import connected_components

#: Shingles whose frequency decides their place in the order; the rest come before them.
FREQUENT_SHINGLES = 500_000
#: More pairs than these are shuffled with the sets instead of sent to them.
MAX_BROADCAST_PAIRS = 1_000_000
PAIRS_AT_A_TIME = 250


def _frequent(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the magnitude of their counts. Only the order
    of shingles follows from them, so an estimate will do: each batch of texts reports
    the shingles that it has more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text").to_pylist(), words))
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    values = top.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(top.column("n").to_numpy()[order] + 1).astype(np.int64)


def _prefix(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The shingles of which a linked text must share one."""
    length = len(shingles) - -(-len(shingles) * percent // 100) + 1
    values, magnitude = frequent
    weight = np.zeros(len(shingles), np.int64)
    if len(values):
        at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
        weight = np.where(values[at] == shingles, magnitude[at], 0)
    return shingles[np.lexsort((shingles, weight))[:length]]


def _pack(shingles: np.ndarray) -> bytes:
    """The upper five bytes of each hash; by them, two different shingles agree once in 10**12."""
    return np.unique(shingles >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(value: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, 5)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :5] = packed
    return out.view(np.uint64).ravel()


def near_duplicate_classes(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Class of every text: doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id
    that can be reached over links, its own included.

    Two texts are linked when 100 * |intersection| >= ``percent`` * |union| of their distinct
    shingles. Texts with fewer than ``shingle_words`` words are one shingle; NULL texts and
    texts without words are linked with nothing. Each input row gives one row; other columns
    are ignored. Rows that share a doc_id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    frequent = spark.sparkContext.broadcast(_frequent(docs, shingle_words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes = [], [], []
            for shingles in shingle_sets(batch.column("text").to_pylist(), shingle_words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                prefixes.append(_prefix(shingles, frequent.value, percent).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "prefix"],
            )

    signed = stored(docs.mapInArrow(sign, f"doc_id {id_type}, n_shingles long, digest binary, prefix array<long>"), "shingle-prefixes")
    # texts with equal sets are one from here on, under their smallest id
    copies = signed.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    texts = copies.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    texts = stored(texts, "distinct-sets")
    first = copies.join(texts, (copies["digest"] == texts["digest"]) & (copies["doc_id"] == texts["text_id"]))
    postings = first.select("text_id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "shingle"))
    shared = postings.groupBy("shingle").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a < b").select("shingle")
    postings = stored(postings.join(shared, "shingle").distinct(), "shared-shingles")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_pack(s) for s in shingle_sets(batch.column("text").to_pylist(), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["text_id", "shingles"])

    involved = postings.select(F.col("text_id").alias("doc_id")).distinct()
    texts_involved = docs.join(involved, "doc_id").dropDuplicates(["doc_id"])
    sets = stored(texts_involved.mapInArrow(gather, f"text_id {id_type}, shingles binary"), "shingle-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                x, y = _unpack(one), _unpack(other)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def links(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are linked."""
        # few texts stand in pairs, so the pairs go to the sets and not the other way round
        pairs = broadcast_if_small(stored(pairs, "pairs"), MAX_BROADCAST_PAIRS)
        one = sets.select(F.col("text_id").alias("a"), F.col("shingles").alias("one")).join(pairs, "a")
        other = sets.select(F.col("text_id").alias("b"), F.col("shingles").alias("other")).join(pairs, "b", "left_semi")
        compared = one.join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, f"a {id_type}, b {id_type}")
        return stored(compared, "links", batch_rows=PAIRS_AT_A_TIME)

    def enough(n: str, place: str, m: str, other_place: str = "0") -> Column:
        """Whether texts of n and m shingles can be linked if the first one they share has these places."""
        return F.expr(f"least({n} - {place}, {m} - {other_place}) * {100 + percent} >= ({n} + {m}) * {percent}")

    def groups_of(edges: DataFrame) -> DataFrame:
        """Each text that is linked, and the smallest of its group."""
        return stored(connected_components(edges, "a", "b").select(F.col("node").alias("text_id"), F.col("component").alias("group")), "groups")

    # of the texts with a shingle, the one that has least before it differs least from the others
    leader = postings.groupBy("shingle").agg(F.min(F.struct(F.expr("place / n"), F.xxhash64("text_id"), "text_id", "n", "place")).alias("leader"))
    offers = postings.join(leader, "shingle").where((F.col("text_id") != F.col("leader.text_id")) & enough("n", "place", "leader.n", "leader.place"))
    offers = offers.groupBy(F.col("text_id").alias("a"), F.col("leader.text_id").alias("b")).count()
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), "b"))
    groups = groups_of(links(offers.withColumn("best", best).where("best = 1").select("a", "b")))

    # the matrix: which groups have a shingle, their smallest text, and how far one of them reaches
    grouped = postings.join(groups, "text_id", "left").withColumn("group", F.coalesce("group", "text_id"))
    grouped = stored(grouped, "grouped-shingles")
    apart = grouped.groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("shingle")
    rows = stored(grouped.join(apart, "shingle"), "open-shingles")
    # a pair is close enough if each text reaches the other's size from the place of the shingle on;
    # this is enough(), solved for one side
    reach = F.expr(f"100 * n - {100 + percent} * place")
    matrix = rows.groupBy("shingle", "group").agg(F.min("n").alias("low"), F.max(reach).alias("reach"))
    meets = (F.col("group") < F.col("other")) & (reach >= F.col("low") * percent) & (F.col("reach") >= F.col("n") * percent)
    asks = rows.join(matrix.withColumnRenamed("group", "other"), "shingle").where(meets).select("shingle", "text_id", "n", "place", "other")
    members = rows.select("shingle", F.col("group").alias("other"), F.col("text_id").alias("b"), F.col("n").alias("m"), F.col("place").alias("place_b"))
    pairs = asks.join(members, ["shingle", "other"]).where(enough("n", "place", "m", "place_b"))
    across = links(pairs.select(F.col("text_id").alias("a"), "b").distinct())
    groups = groups_of(across.unionByName(groups.select(F.col("text_id").alias("a"), F.col("group").alias("b"))))

    by_text = texts.join(groups, "text_id", "left").select("digest", F.coalesce("group", "text_id").alias("component_id"))
    by_text = stored(by_text, "classes-by-set")
    return signed.select("doc_id", "n_shingles", "digest").join(by_text, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
