"""A small folder of tables with odd rows, for the jobs themselves."""

from __future__ import annotations

import random
import tempfile

import pytest

ODD_TEXTS = [
    None, "", " \t\n", "one", "É é K naïve", "a▁b", "<|endoftext|> and <s> are plain text", "\x00\x01", "日本語 text 🙂",
    " leading", "trailing  ", "An MIT License, or the mit license\n" * 3, "x" * 3000, "\n" * 1_200_000, "word " * 40_000,
]


@pytest.fixture(scope="session")
def corpus_rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: random words, copies, odd texts, a repeated row and a NULL id."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeé ", k=draw.randint(1, 7))) for _ in range(200)]
    texts = [*ODD_TEXTS, *(" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60))]
    texts += texts[-5:]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    return [*rows, rows[-1], (None, "no id")]


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus_rows) -> str:
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "x", 1) for i, t in corpus_rows]
    spark.createDataFrame(rows, "doc_id long, text string, groups string, row int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, corpus_dir) -> str:
    folder = tempfile.mkdtemp(prefix="empty-")
    spark.read.parquet(f"{corpus_dir}/documents.parquet").where("false").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder
