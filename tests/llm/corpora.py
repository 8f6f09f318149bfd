"""Small test corpora for the text operators. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tablewarden.session import create_summary_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "kept",
    "text_hash",
    "node",
    "digest",
    "words",
    "topic",
    "n_tokens",
    "score",
    "ids",
    "_spread",
    "`a.b`",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def generate_text(seed: object, n_sentences: int = 8) -> str:
    """Generate one line of sentences made of random pseudo-words. Different seeds share no passages."""
    rng = random.Random(str(seed))

    def generate_sentence() -> str:
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(rng.randint(6, 14))
        )
        return " ".join(words).capitalize() + "."

    return " ".join(generate_sentence() for _ in range(n_sentences))


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c ", "en", None),
    (4, "Word", None, None),
    (5, "Ünï çödé ÀÉ 日本語。 😀 İstanbul ß \x00 <|endoftext|> it's", "fr", "web"),
    (6, generate_text("repeated"), "en", "web"),
    (6, generate_text("repeated"), "en", "web"),
    (7, generate_text("one id"), "en", "web"),
    (7, generate_text("two texts"), "en", "web"),
    (None, generate_text("no id"), "en", "web"),
    (None, None, None, None),
    (-(2**63), generate_text("lowest"), "en", "books"),
    (2**63 - 1, generate_text("highest"), "en", "books"),
    (8, "\n".join(generate_text(("long", line)) for line in range(900)), "en", "books"),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or full ``DOCS_SCHEMA`` rows and add ``CONFLICTING_COLUMNS``."""
    full_rows = [(*row, "en", "web")[:4] for row in rows]
    return create_summary_df(spark, full_rows, DOCS_SCHEMA).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def read_sample_rows(sample_dir: str, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())[:4]
        for row in pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
    ]


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    loaded = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    loaded.encode_special_tokens = True
    return loaded


def encode_token_bytes(
    text: str | None, end_id: int, name: str = "byte_bpe_50k.json"
) -> bytes:
    """Tokenize the full text in one call, append ``end_id`` and serialize the IDs as little-endian uint32."""
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    ).tobytes()


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
        if node in plan
    ]
