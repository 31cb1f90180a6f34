"""Jobs over the corpus tables, one function (spark, tables_dir) -> DataFrame each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import alignment, language_model, licenses, near_duplicates, neighbour_graph, packing, repeated_passages, toxicity, url_rules, vector_search, whitening
from loadwright.llm.decontamination import judge_contamination
from loadwright.llm.storage import stored
from loadwright.llm.token_counts import TokenizerFile, token_counts
from loadwright.sources.tables import read_table
from loadwright.workspace import new_workspace

SEQUENCE_TOKENS = 1024
#: Closes every document in a packed sequence.
END_OF_DOCUMENT = 2
MODEL_TOKEN_LIMIT = 4096

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _fold(id_column: str, parts: int):
    """Part of the table that a row belongs to, by the checksum of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % parts


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 1024 tokens as best fit needs."""
    tokenizer = packing.ByteLevelTokenizer.read(_tokenizer_path("byte_bpe_50k.json"))
    documents = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(documents, tokenizer, end_id=END_OF_DOCUMENT, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document, with labels and a score."""
    return licenses.label_licenses(read_table(spark, tables_dir, "documents"), licenses.license_templates(spark))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under models learned from six of seven of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 7) == 2
    scored = language_model.score_texts(documents.select("doc_id", "text", (~F.coalesce(held_out, F.lit(False))).alias("trains")))
    return scored.select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte"
    )


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    embeddings = read_table(spark, tables_dir, "embeddings").where(vector_search.usable(F.col("embedding")))
    vectors = embeddings.select("vec_id", vector_search.quantise(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte passages of earlier ones."""
    cut = repeated_passages.remove_repeated(read_table(spark, tables_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, tables_dir: str, cache_path: str | None = None) -> DataFrame:
    """Tokens of every document, and which ones exceed a model's limit. Pass the same
    ``cache_path`` to later runs to encode only new texts."""
    tokenizer = TokenizerFile.read(_tokenizer_path("piece_bpe_32k.model"))
    cache_path = cache_path or new_workspace(spark, "token_counts").path("cache")
    counts = token_counts(read_table(spark, tables_dir, "documents"), tokenizer, cache_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > MODEL_TOKEN_LIMIT)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document: four-word shingles, similarity 0.85."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark item, ten words at a time."""
    judged = judge_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window_words=10)
    return judged.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three of four of them."""
    documents, held_out = read_table(spark, tables_dir, "documents"), _fold("doc_id", 4) == 2
    model = toxicity.learn_from_labels(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how
    common the pairs that meet there are in the corpus."""
    first = packing.ByteLevelTokenizer.read(_tokenizer_path("byte_bpe_50k.json"))
    second = alignment.PieceTokenizer(TokenizerFile.read(_tokenizer_path("piece_bpe_32k.model")))
    aligned = alignment.aligned_texts(read_table(spark, tables_dir, "documents"), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-texts")
    return alignment.weigh_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four strongest components, with variance 1 in each. A
    deviation beyond 64 bits is NULL."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whitened_vectors(vectors, components=4).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def search_neighbour_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest vectors for every twentieth vector, found through graphs."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbour_graph.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 20)
