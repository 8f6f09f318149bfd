"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last only
filter ``docs``, preserving any extra columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm.documents import read_table, filter_kept_documents
from tablewarden.llm.exact_dedup import deduplicate
from tablewarden.llm.mixing import sample_mixture
from tablewarden.llm.packing import pack, unpack_pieces
from tablewarden.llm.quality import evaluate_quality
from tablewarden.llm.simhash import group_near_duplicates
from tablewarden.session import spool


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents and outliers by language and source. Duplicate rows get the same result."""
    return filter_kept_documents(docs, evaluate_quality(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id."""
    return filter_kept_documents(docs, deduplicate(docs), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping exactly one row with the smallest id in each SimHash cluster."""
    return filter_kept_documents(
        docs, group_near_duplicates(docs, shingle_words=4, max_distance=4), once=True
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, downweighting dominant sources, languages and topics. Duplicate rows share a result."""
    return filter_kept_documents(docs, sample_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return one row per piece, with its position and ids."""
    return unpack_pieces(pack(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to shared storage for the next."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs
