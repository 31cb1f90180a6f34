"""Benchmark passages in training texts, by a prefix-filtered join.

An item is cut into windows of consecutive words. A text holds a window only if
it holds the window's rarest word pair, so that pair alone, the window's prefix in
order of rarity, is joined to the texts. Where it meets a text, the pair's place
in the window fixes where the window would begin and end; both must lie inside
the text (the positional and length bounds), and the words there are then
compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadwright.llm.storage import broadcast_if_small, stored
from loadwright.llm.words import word_array


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of the items: ``window`` (its words) and item_id. Items with
    fewer words than a window are one window; items without words have none."""
    words = items.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))))
    return words.select("item_id", "words", starts.alias("at")).select(
        "item_id", F.slice("words", F.col("at"), F.lit(window_words)).alias("window")
    ).distinct()


def find_passages(
    docs: DataFrame, items: DataFrame, *, window_words: int = 10, max_broadcast_rows: int = 1_000_000
) -> tuple[DataFrame, DataFrame]:
    """Places in the texts where item windows occur, and the items that have them.

    The first table has doc_id, text_hash, ``window_id``, ``first_word`` and
    ``end_word`` (exclusive; words counted from 0); the second window_id and item_id.
    Repeated documents give their places once; texts that differ are kept apart
    even under one doc_id.
    """
    owners = stored(item_windows(items, window_words), "benchmark-windows")
    windows = owners.select("window").distinct().select("window", F.sha2(F.array_join("window", " "), 256).alias("window_id"))

    # A window of several words has its pairs as candidates, a window of one word that word.
    single = F.size("window") == 1
    candidates = windows.select("*", F.posexplode("window").alias("offset", "word")).select(
        "window_id", "window", "offset", single.alias("single"), "word",
        F.when(~single, F.get("window", F.col("offset") + 1)).alias("next_word"),
    ).where("single OR next_word IS NOT NULL")
    candidates = candidates.withColumn("token", F.xxhash64("word", "next_word"))
    candidates = stored(candidates, "benchmark-candidates")
    tokens = broadcast_if_small(stored(candidates.select("token").distinct(), "benchmark-tokens"), max_broadcast_rows)
    has_single = not candidates.where("single").isEmpty()

    def positions(df: DataFrame) -> DataFrame:
        """Every word of the texts with the one after it: token and text_at."""
        words = F.col("words")
        following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
        each = df.select("*", F.posexplode(F.arrays_zip(words.alias("a"), following.alias("b"))).alias("text_at", "pair"))
        pairs = F.xxhash64("pair.a", "pair.b")
        if not has_single:
            return each.withColumn("token", pairs)
        alone = F.xxhash64("pair.a", F.lit(None).cast("string"))
        return each.withColumn("token", F.explode(F.array_distinct(F.array(pairs, alone))))

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_array(F.col("text")).alias("words"))
    frequency = positions(texts.select("words")).select("token").join(tokens, "token").groupBy("token").count()
    frequency = stored(frequency, "benchmark-frequencies")

    rarity = Window.partitionBy("window_id").orderBy("count", "offset")
    prefixes = candidates.join(frequency, "token").withColumn("rank", F.row_number().over(rarity))
    # a window with a candidate that no text has cannot occur
    complete = F.count("*").over(Window.partitionBy("window_id")) == F.greatest(F.size("window") - 1, F.lit(1))
    prefixes = prefixes.withColumn("complete", complete).where("rank = 1 AND complete").select("window_id", "window", "offset", "token")
    prefixes = broadcast_if_small(stored(prefixes, "benchmark-prefixes"), max_broadcast_rows)

    start, length = F.col("text_at") - F.col("offset"), F.size("window")
    found = positions(texts).join(prefixes, "token").where(
        (start >= 0) & (start + length <= F.size("words"))
        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
    )
    places = found.select("doc_id", "text_hash", "window_id", start.alias("first_word"), (start + length).alias("end_word")).distinct()
    owners = owners.select(F.sha2(F.array_join("window", " "), 256).alias("window_id"), "item_id")
    return stored(places, "benchmark-places"), owners


def judge_contamination(docs: DataFrame, items: DataFrame, *, window_words: int = 10) -> DataFrame:
    """How much of every text is benchmark passage.

    Returns one row for each input row: doc_id, ``text_hash``, ``n_words``, ``n_hit``
    (words inside an occurring window), ``n_items`` (items with such windows) and
    ``item_ids`` (them, sorted as strings). Matching ignores the case of A-Z and all
    that stands between words. NULL texts and items have no words.
    """
    places, owners = find_passages(docs, items, window_words=window_words)
    key = ["doc_id", "text_hash"]
    # words that a window adds to those before it; one text's windows only
    before = F.max("end_word").over(Window.partitionBy(*key).orderBy("first_word").rowsBetween(Window.unboundedPreceding, -1))
    starts = places.groupBy(*key, "first_word").agg(F.max("end_word").alias("end_word"))
    added = F.greatest(F.col("end_word") - F.greatest("first_word", F.coalesce(before, F.lit(0))), F.lit(0))
    hit = starts.withColumn("added", added).groupBy(*key).agg(F.sum("added").cast("long").alias("n_hit"))
    ids = places.select(*key, "window_id").distinct().join(owners, "window_id").groupBy(*key).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    summary = stored(hit.join(ids, same(hit, ids), "left").select(hit["doc_id"], hit["text_hash"], "n_hit", "item_ids"), "benchmark-hits")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(word_array(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return counted.join(summary, same(counted, summary), "left").select(
        counted["doc_id"], counted["text_hash"], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("item_ids", none)).cast("long").alias("n_items"), F.coalesce("item_ids", none).alias("item_ids"),
    )
