"""Prepare a document corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with their
columns; the last one returns the packed pieces. ``run`` writes every stage's result to the
shared folder and hands the table read back to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import near_duplicates, packing, repeated_passages, toxicity
from loadwright.llm.decontamination import judge_contamination
from loadwright.llm.storage import stored
from loadwright.sources.tables import read_table

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
#: Shorter repeats, such as license lines and set phrases, stay in the texts.
REPEATED_BYTES = 150
BENCHMARK_WORDS = 10
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labelled ones finds toxic."""
    model = toxicity.learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.reject_toxic(docs, model, toxicity.TOXIC_FROM)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked as near duplicates, keep the one with the smallest id."""
    classes = near_duplicates.near_duplicate_classes(docs, shingle_words=SHINGLE_WORDS, percent=SIMILARITY_PERCENT)
    return docs.join(classes.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; every document stays."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = repeated_passages.remove_repeated(docs, length=REPEATED_BYTES, whole_characters=True, carry=others)
    cut = cut.withColumn("text", F.decode("kept", "UTF-8"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def reject_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item, or a shorter item whole."""
    judged = judge_contamination(docs, read_table(spark, tables_dir, "benchmark"), window_words=BENCHMARK_WORDS)
    found = judged.where(F.col("n_hit") > 0).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences by best fit."""
    tokenizer = packing.ByteLevelTokenizer.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, tokenizer, end_id=END_OF_DOCUMENT, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", reject_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
