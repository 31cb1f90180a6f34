"""Scoring texts with a context-mixing language model over bytes.

A text is read as its words in lower case, each closed by a space; one more space closes
the text. Each byte is predicted bit by bit. Several predictors, one for each length of
context, know how often each byte followed that context in all training texts; a logistic
mixer combines their estimates with weights chosen by a gate (the longest context that has
been seen, and how often), and a last table corrects the mixed probability by what
actually followed. Contexts cross word borders, so a word's cost depends on what stands
before it.

The last bytes and the word so far decide every estimate for the next byte. Such a
situation is counted and costed once, wherever it stands. The counts are Spark tables with
a row for each context and next byte, which grow with the texts. Weights and corrections
are refined on the situations of the training texts, as often as each occurs and as if the
byte to predict had not been counted itself.

While a text is read, its probabilities adapt to it: words that it has had already become
more likely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.storage import broadcast_if_small, stored

LOWER = bytes(range(256)).lower()
#: Bytes of context of each predictor; None is the whole word so far.
ORDERS = (0, 1, 2, 3, 5, None)
#: The longest context and the next byte fit into a long.
REACH = max(o or 0 for o in ORDERS)
LEVELS = 4
GATES = len(ORDERS) * LEVELS
CORRECTION_BINS = 33
SITUATIONS_AT_A_TIME = 5_000
BYTES_AT_A_TIME = 2_000_000
#: How many words of a text count as much as the whole corpus.
INERTIA = 2_000
FLUSH_WORDS = 500_000
TABLE_BITS = 22
SMALL_TABLE_ROWS = 100_000
FACTOR = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()


def _situations(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of the texts, given as words: the bytes before it and itself as one
    number (``recent``), a hash of its word's bytes before it (``prefix``), and whether a
    word begins there. The empty word that closes a text is added."""
    pad = b" " * REACH
    data = np.frombuffer(b"".join(pad + b" ".join([*words, b""]) + b" " for words in texts), np.uint8)
    lengths = np.fromiter((sum(map(len, words)) + len(words) + 1 for words in texts), np.int64, len(texts))
    real = np.ones(len(data), bool)
    starts = np.cumsum(lengths + REACH) - lengths - REACH
    real[(starts[:, None] + np.arange(REACH)).ravel()] = False
    recent = data.astype(np.int64)
    for back in range(1, REACH + 1):
        recent[back:] |= data[:-back].astype(np.int64) << (8 * back)
    begins = np.append(True, data[:-1] == 0x20)
    # a running polynomial, shifted back to the beginning of each word
    powers = np.full(len(data), FACTOR, np.uint64)
    inverse = np.full(len(data), pow(FACTOR, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers
    before = np.cumsum(terms) - terms
    start = np.maximum.accumulate(np.where(begins, np.arange(len(data)), 0))
    prefix = (before - before[start]) * inverse[start]
    return recent[real], prefix[real].view(np.int64), begins[real]


def _names(recent: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """One hash for each situation and next byte."""
    mixed = (prefix.view(np.uint64) ^ (recent.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(FACTOR)


def _portions(texts: list[list[bytes]]) -> Iterator[slice]:
    """Neighbouring texts of bounded size together."""
    begin = size = 0
    for number, words in enumerate(texts):
        size += sum(map(len, words)) + len(words)
        if size > BYTES_AT_A_TIME:
            yield slice(begin, number + 1)
            begin, size = number + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def count_situations(docs: DataFrame) -> DataFrame:
    """Situations of all texts with their next byte: ``name``, ``recent``, ``prefix``,
    ``times`` in the training texts (0 if only others have them) and in ``all`` texts.

    ``docs`` has text and ``trains`` (boolean)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [split_words(t) for t in batch.column("text").to_pylist()]
            trains = np.array(batch.column("trains").to_pylist(), bool)
            for part in _portions(texts):
                recent, prefix, _ = _situations(texts[part])
                lengths = [sum(map(len, words)) + len(words) + 1 for words in texts[part]]
                names = _names(recent, prefix)
                order = np.argsort(names)
                first = np.flatnonzero(np.append(True, np.diff(names[order]) != 0))
                times = np.add.reduceat(np.repeat(trains[part], lengths)[order].astype(np.int64), first)
                every, one = np.diff(np.append(first, len(names))), order[first]
                columns = (names[one].view(np.int64), recent[one], prefix[one], times, every)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["name", "recent", "prefix", "times", "all"])

    found = docs.select("text", "trains").mapInArrow(count, "name long, recent long, prefix long, times long, all long")
    return found.groupBy("name", "recent", "prefix").agg(F.sum("times").alias("times"), F.sum("all").alias("all"))


def _context(order: int | None) -> Column:
    return F.col("prefix") if order is None else F.shiftright("recent", 8).bitwiseAND(F.lit((1 << 8 * order) - 1).cast("long"))


def followers(situations: DataFrame, order: int | None) -> DataFrame:
    """What followed each context of one length: ``context``, ``next`` (byte) and ``counts``,
    nine floats: how often that byte followed, then for each of its bits, from the highest,
    how often the bits before it were the same and this one was not."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bytes_after = batch.column("after")
            owner = np.repeat(np.arange(len(batch)), bytes_after.value_lengths().to_numpy(zero_copy_only=False))
            pairs = bytes_after.flatten()
            place = owner * 256 + pairs.field("next").to_numpy(zero_copy_only=False)
            sort = np.argsort(place)
            place, same = place[sort], pairs.field("times").to_numpy(zero_copy_only=False)[sort]
            counts = np.empty((len(place), 9), np.float32)
            counts[:, 0] = own = same
            for bit in range(7, -1, -1):
                group = place >> (8 - bit)
                first = np.flatnonzero(np.append(True, np.diff(group) != 0)) if len(group) else np.zeros(0, np.int64)
                total = np.repeat(np.add.reduceat(same, first), np.diff(np.append(first, len(group)))) if len(group) else same
                counts[:, bit + 1], own = total - own, total
            yield pa.RecordBatch.from_arrays([
                batch.column("context").take(pa.array(owner)), pa.array(place & 255),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(36), len(place), [None, pa.py_buffer(counts.tobytes())]).cast(pa.binary()),
            ], ["context", "next", "counts"])

    cells = situations.groupBy(_context(order).alias("context"), F.col("recent").bitwiseAND(255).alias("next")).agg(F.sum("times").alias("times"))
    together = cells.groupBy("context").agg(F.collect_list(F.struct("next", "times")).alias("after"))
    return together.mapInArrow(spread, "context long, next long, counts binary")


def with_counts(situations: DataFrame) -> DataFrame:
    """Add the counts of every predictor, ``counts_0`` and so on."""

    def add(df: DataFrame, number: int) -> DataFrame:
        known = stored(followers(situations, ORDERS[number]), "followers").withColumnRenamed("counts", f"counts_{number}")
        keyed = df.withColumns({"context": _context(ORDERS[number]), "next": F.col("recent").bitwiseAND(255)})
        return keyed.join(broadcast_if_small(known, SMALL_TABLE_ROWS), ["context", "next"]).drop("context", "next")

    return reduce(add, reversed(range(len(ORDERS))), situations)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, with their counts by row, predictor and bit, and their next bytes."""
    for batch in batches:
        for at in range(0, len(batch), SITUATIONS_AT_A_TIME):
            part = batch.slice(at, SITUATIONS_AT_A_TIME)
            columns = [np.frombuffer(b"".join(part.column(f"counts_{i}").to_pylist()), np.float32).reshape(-1, 9) for i in range(len(ORDERS))]
            yield part, np.stack(columns, 1), part.column("recent").to_numpy() & 255


class ByteModel:
    """``weights`` are the mixer's, by gate; ``corrections`` map binned log-odds to refined
    ones, by gate."""

    def __init__(self) -> None:
        self.weights = np.full((GATES, len(ORDERS)), 1.2 / len(ORDERS), np.float32)
        self.corrections = np.tile(np.linspace(-12, 12, CORRECTION_BINS), (GATES, 1)).astype(np.float32)

    @staticmethod
    def _estimates(counts: np.ndarray, following: np.ndarray, own: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit, from the lowest: its value, the log-odds of each predictor for a 1,
        and the gate. ``own`` counts are taken out first."""
        few = np.float32(0.2)
        same = np.maximum(counts[:, :, 0] - np.float32(own), 0)
        for place in range(7, -1, -1):
            other = counts[:, :, place + 1]
            bit = (following >> (7 - place)) & 1
            odds = np.log((same + few) / (other + few)) * (2 * bit - 1).astype(np.float32)[:, None]
            same = same + other
            longest = len(ORDERS) - 1 - np.argmax(same[:, ::-1] > 0, 1)
            times = same[np.arange(len(same)), longest]
            gate = longest * LEVELS + np.minimum(np.log2(times + 1) / 2, LEVELS - 1).astype(np.int64)
            yield bit, np.clip(odds, -12, 12), gate

    def _refined(self, gate: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = (mixed + 12) * ((CORRECTION_BINS - 1) / 24)
        low = np.minimum(at.astype(np.int64), CORRECTION_BINS - 2)
        part = at - low.astype(np.float32)
        table = self.corrections
        return table[gate, low] * (1 - part) + table[gate, low + 1] * part, low, part

    def learn(self, counts: np.ndarray, following: np.ndarray, times: np.ndarray, rate: float = 0.3) -> None:
        """Refine weights and corrections with these situations, each occurring so many times."""
        size = GATES * CORRECTION_BINS
        for bit, odds, gate in self._estimates(counts, following, own=1):
            mixed = np.clip((odds * self.weights[gate]).sum(1), -12, 12)
            error = times * (bit - 1 / (1 + np.exp(-mixed)))
            refined, low, part = self._refined(gate, mixed)
            miss = times * (bit - 1 / (1 + np.exp(-refined)))
            scale = np.bincount(gate, times * (odds**2).sum(1), GATES) + 50
            for predictor in range(len(ORDERS)):
                self.weights[:, predictor] += rate * np.bincount(gate, error * odds[:, predictor], GATES) / scale * len(ORDERS)
            cell = gate * CORRECTION_BINS + low
            step = np.bincount(cell, miss * (1 - part), size) + np.bincount(cell + 1, miss * part, size)
            mass = np.bincount(cell, times * (1 - part), size) + np.bincount(cell + 1, times * part, size)
            self.corrections += (0.5 * step / (mass + 50)).reshape(self.corrections.shape).astype(np.float32)

    def log10_probabilities(self, counts: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Of each situation's next byte."""
        total = np.zeros(len(counts))
        for bit, odds, gate in self._estimates(counts, following, own=0):
            refined, _, _ = self._refined(gate, np.clip((odds * self.weights[gate]).sum(1), -12, 12))
            total -= np.logaddexp(0, np.where(bit == 1, -refined, refined))
        return total / np.log(10)


def train(counted: DataFrame) -> ByteModel:
    """Learn weights and corrections from all situations of the training texts. Each task
    learns from its part; what reaches the driver has a fixed size for each task."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, read = ByteModel(), 0
        for part, counts, following in _chunks(batches):
            times = part.column("times").to_numpy()
            own.learn(counts, following, times)
            read += int(times.sum())
        yield pa.RecordBatch.from_pylist([{"read": float(read), "weights": own.weights.ravel().tolist(), "corrections": own.corrections.ravel().tolist()}])

    model = ByteModel()
    learned = [r for r in counted.where("times > 0").mapInArrow(refine, "read double, weights array<double>, corrections array<double>").collect() if r["read"]]
    if learned:
        share = [r["read"] for r in learned]
        for name in ("weights", "corrections"):
            mean = np.average([r[name] for r in learned], 0, share)
            setattr(model, name, mean.reshape(getattr(model, name).shape).astype(np.float32))
    return model


def situation_costs(docs: DataFrame) -> DataFrame:
    """``name``, ``all`` (occurrences) and ``cost`` (log10 probability of the next byte) of
    every situation in the texts."""
    counted = stored(with_counts(stored(count_situations(docs), "situations")), "context-counts")
    shared = docs.sparkSession.sparkContext.broadcast(train(counted))

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, counts, following in _chunks(batches):
            costs = shared.value.log10_probabilities(counts, following)
            yield pa.RecordBatch.from_arrays([part.column("name"), part.column("all"), pa.array(costs, pa.float32())], ["name", "all", "cost"])

    return stored(counted.mapInArrow(cost, "name long, all long, cost float"), "situation-costs")


def count_words(docs: DataFrame) -> DataFrame:
    """Distinct words of all texts with their ``count`` in the training texts (0 if only
    others have them). The empty word stands for the end of a text.

    ``docs`` has text and ``trains`` (boolean)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, other = Counter(), set()

        def flush():
            other.difference_update(learned)
            words = [*learned, *other]
            counts = pa.array([*learned.values(), *repeat(0, len(other))], pa.int64())
            learned.clear(), other.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), counts], ["word", "count"])

        for batch in batches:
            for text, trains in zip(batch.column("text"), batch.column("trains").to_pylist()):
                words = split_words(text.as_py())
                (learned.update if trains else other.update)(words)
                (learned.update if trains else other.update)((b"",))
                if len(learned) + len(other) > FLUSH_WORDS:
                    yield flush()
        yield flush()

    found = docs.select("text", "trains").mapInArrow(count, "word binary, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


def _earlier(names: np.ndarray) -> np.ndarray:
    """How often each entry has occurred before."""
    order = np.argsort(names, kind="stable")
    ordered = names[order]
    out = np.empty(len(names), np.int64)
    out[order] = np.arange(len(names)) - np.searchsorted(ordered, ordered)
    return out


class CostTable:
    """Costs of frequent situations by slot; of those that share one, the most frequent stays."""

    def __init__(self, frequent: pa.Table) -> None:
        """``frequent`` has name and cost, most frequent first."""
        names = frequent.column("name").to_numpy()[::-1].view(np.uint64)
        self.names, self.costs = np.zeros(1 << TABLE_BITS, np.uint64), np.full(1 << TABLE_BITS, np.nan, np.float32)
        slots = (names >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        self.names[slots], self.costs[slots] = names, frequent.column("cost").to_numpy()[::-1]

    def find(self, names: np.ndarray) -> np.ndarray:
        """Their costs, NaN for those that are not here."""
        slots = (names >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        return np.where(self.names[slots] == names, self.costs[slots], np.float32(np.nan))


def score_texts(docs: DataFrame, *, frequent_words: int = 400_000, frequent_situations: int = 2_000_000) -> DataFrame:
    """Score every text by the training texts.

    ``docs`` has doc_id, text and ``trains``. Returns one row for each input row: doc_id,
    trains, ``n_bytes``, ``n_tokens`` (words and the end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (word frequencies with one added to each), ``score``
    (log10 probability by the byte model) and ``bits_per_byte``. NULL texts are empty.

    Bounded tables of the most frequent words and situations are sent to the tasks; the
    others of each text join theirs.
    """
    context = docs.sparkSession.sparkContext
    words = stored(count_words(docs), "word-counts")
    count = F.col("count")
    total = words.agg(F.coalesce(F.sum(count), F.lit(0)).alias("n"), F.count_if(count > 0).alias("v")).first()
    n, v = total["n"], total["v"]
    costs = situation_costs(docs)
    usual_words = context.broadcast(words.orderBy(F.desc("count"), "word").limit(frequent_words).toArrow())
    usual_costs = context.broadcast(costs.orderBy(F.desc("all"), "name").limit(frequent_situations).select("name", "cost").toArrow())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each text, one for each of its words that is not frequent, and
        one for each situation that is not, with what is known of its word's cost."""
        place = {w: i for i, w in enumerate(usual_words.value.column("word").to_pylist())}
        counts = np.append(usual_words.value.column("count").to_numpy(), 0)
        base, table = np.log10((counts + 1) / (n + v + 1)), CostTable(usual_costs.value)
        for batch in batches:
            texts = [split_words(t) for t in batch.column("text").to_pylist()]
            for part in _portions(texts):
                recent, prefix, begins = _situations(texts[part])
                names = _names(recent, prefix)
                cost = table.find(names)
                missing = np.flatnonzero(np.isnan(cost))
                cost[missing] = 0
                word_of = np.cumsum(begins) - 1
                word_cost = np.bincount(word_of, cost)
                whole = np.ones(len(word_cost), bool)
                whole[word_of[missing]] = False
                sums, rare_words, rare_owners, places, repeats, done = [], [], [], [], [], 0
                for number, words_here in enumerate(texts[part], part.start):
                    found = [*words_here, b""]
                    at = np.fromiter(map(place.get, found, repeat(-1)), np.int64, len(found))
                    rare = np.flatnonzero(at < 0)
                    own: dict[bytes, int] = {}
                    ids = at.copy()
                    ids[rare] = [-1 - own.setdefault(found[i], len(own)) for i in rare]
                    earlier, here, usual = _earlier(ids), slice(done, done + len(found)), at[at >= 0]
                    # a long word's probability can be too small for a float
                    with_earlier = np.log10(np.where(earlier > 0, INERTIA * 10.0 ** word_cost[here] + earlier, 1))
                    adapted = np.where(earlier > 0, with_earlier, np.log10(INERTIA) + word_cost[here]) - np.log10(INERTIA + np.arange(len(found)))
                    sums.append((sum(map(len, found)) + len(found), len(found), int((counts[usual] > 0).sum()), base[usual].sum(), adapted[whole[here]].sum()))
                    rare_words += [found[i] for i in rare]
                    rare_owners += [number] * len(rare)
                    places.append(np.arange(len(found)))
                    repeats.append(earlier)
                    done += len(found)
                text_of = np.repeat(np.arange(part.start, part.stop), [*map(len, places)])
                lacking = word_of[missing]
                owners = np.concatenate([np.arange(part.start, part.stop), np.array(rare_owners, np.int64), text_of[lacking]])
                gap, gap_after = [None] * (len(sums) + len(rare_words)), [None] * len(missing)
                columns = {c: batch.column(c).take(pa.array(owners)) for c in ("doc_id", "trains", "row")}
                columns["word"] = pa.array([None] * len(sums) + rare_words + gap_after, pa.binary())
                for name, values in (
                    ("name", names[missing].view(np.int64)), ("place", np.concatenate(places)[lacking]),
                    ("earlier", np.concatenate(repeats)[lacking]), ("known_cost", word_cost[lacking]),
                ):
                    kind = pa.float64() if name == "known_cost" else pa.int64()
                    columns[name] = pa.concat_arrays([pa.array(gap, kind), pa.array(values, kind)])
                for name, values in zip(("n_bytes", "n_tokens", "n_known", "base", "score"), zip(*sums)):
                    kind = pa.float64() if name in ("base", "score") else pa.int64()
                    columns[name] = pa.array([*values, *repeat(None, len(owners) - len(sums))], kind)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    # The row numbers are stored together with what was looked up for them.
    numbered = docs.select("doc_id", "trains", "text", F.monotonically_increasing_id().alias("row"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stored(numbered.mapInArrow(
        look_up, f"doc_id {id_type}, trains boolean, row long, word binary, name long, place long, earlier long, "
        "known_cost double, n_bytes long, n_tokens long, n_known long, base double, score double",
    ), "looked-up-words")
    rare_words = found.where("word IS NOT NULL").select("row", "word").join(words, "word").select(
        "row", (count > 0).cast("long").alias("n_known"), F.log10((count + 1) / F.lit(n + v + 1)).alias("base")
    )
    whole = found.where("name IS NOT NULL").select("row", "name", "place", "earlier", "known_cost").join(costs, "name").groupBy(
        "row", "place", "earlier", "known_cost"
    ).agg(F.sum("cost").alias("cost"))
    cost, earlier = F.col("known_cost") + F.col("cost"), F.col("earlier")
    adapted = F.when(earlier > 0, F.log10(INERTIA * F.pow(F.lit(10.0), cost) + earlier)).otherwise(F.log10(F.lit(INERTIA)) + cost)
    rare_costs = whole.select("row", (adapted - F.log10(INERTIA + F.col("place"))).alias("score"))
    sums = ("n_known", "base", "score")
    texts = found.where("n_bytes IS NOT NULL")
    parts = texts.select("row", "n_bytes", "n_tokens", *sums)
    for more in (rare_words, rare_costs):
        parts = parts.unionByName(more, allowMissingColumns=True)
    totals = parts.groupBy("row").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_bytes", "n_tokens", *sums)))
    return texts.select("row", "doc_id", "trains").join(totals, "row").select(
        "doc_id", "trains", "n_bytes", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score", (-F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
