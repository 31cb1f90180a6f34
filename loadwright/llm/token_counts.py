"""Token counts of texts, kept in a cache keyed by digests.

A text is known to the cache by the SHA-256 digest of its normalised content,
and a tokenizer by the digest of its file and library version. Counting joins
the digests to the stored counts, encodes each distinct missing text once, and
appends the new counts, so that a later run over an overlapping corpus encodes
only what is new. Only digests are shuffled to find that out; texts move when they
have to be encoded.
"""

from __future__ import annotations

import hashlib
import importlib.metadata
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.storage import stored

CACHE_SCHEMA = "digest binary, n_tokens long"


def keep_text(text: Column) -> Column:
    """Default normalisation: only NULL changes, to the empty text. Another one
    must not change the number of tokens that a text has."""
    return F.coalesce(text, F.lit(""))


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's file content; ``kind`` is its library."""

    content: bytes
    kind: str

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file."""
        kinds = {".json": "tokenizers", ".model": "sentencepiece"}
        with open(path, "rb") as file:
            return cls(file.read(), kinds[os.path.splitext(path)[1]])

    @property
    def version(self) -> str:
        """Digest of the file and of the library that interprets it."""
        library = f"{self.kind} {importlib.metadata.version(self.kind)}"
        return hashlib.sha256(library.encode() + b"\0" + self.content).hexdigest()

    def counter(self) -> Callable[[list[str]], list[int]]:
        """A function from texts to their token counts, without added tokens."""
        if self.kind == "sentencepiece":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(model.encode(text)) for text in texts]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(self.content.decode())
        model.no_truncation()
        model.no_padding()
        return lambda texts: [len(model.encode(text, add_special_tokens=False).ids) for text in texts]


def token_counts(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = keep_text,
    max_listed: int = 1_000_000,
) -> DataFrame:
    """Count the tokens of every text: id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache_path`` is a folder all executors reach; it is created when missing.
    Every input row gives one row, repeated rows too. NULL texts count as empty,
    NULL ids are kept, other columns are ignored. Up to ``max_listed`` missing digests
    (32 bytes each) are sent to where the texts are; more of them are joined by a shuffle.
    """
    spark = docs.sparkSession
    text = normalise(F.col(text_column))
    keyed = docs.select(
        F.col(id_column), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    path = f"{cache_path.rstrip('/')}/{tokenizer.version}"
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(path)  # so that it can be read
    cache = spark.read.schema(CACHE_SCHEMA).parquet(path)
    missing = stored(keyed.select("digest").distinct().join(cache, "digest", "left_anti"), "missing-digests")
    texts = docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("content"))
    if missing.count() <= max_listed:
        texts = texts.join(F.broadcast(missing), "digest", "left_semi").dropDuplicates(["digest"])
    else:  # copies go before the shuffle, so that a very common text is no hot key
        texts = texts.dropDuplicates(["digest"]).join(missing, "digest", "left_semi")
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value.counter()
        for batch in batches:
            counts = pa.array(count(batch.column("content").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    texts.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(path)
    # runs at the same time may have appended one digest twice
    counts = stored(spark.read.schema(CACHE_SCHEMA).parquet(path).dropDuplicates(["digest"]), "token-counts")
    return keyed.join(counts, "digest").drop("digest")
