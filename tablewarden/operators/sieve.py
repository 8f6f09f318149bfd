"""Prefilter rows by join key to reduce the shuffle when a batch has too many keys to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import key_hash, join_dimension
from tablewarden.session import checkpoint, max_group_rows

# About 11 bits per key, with each key setting 4 bits in one word. The false positive rate is roughly 2%.
_KEYS_PER_BLOCK = 96
_WORDS_PER_BLOCK = 16
_BITS_SET = 4


class KeyPrefilter:
    """Separates rows that may match ``keys`` from rows that cannot. ``n_keys`` is the approximate key count.

    Small key sets are broadcast directly. Larger ones use a blocked Bloom filter, a table of at most ``max_group_rows``
    rows. A saturated filter yields more false positives, but never false negatives.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        max_rows = max_group_rows(keys.sparkSession)
        self._known, self._test = keys, keys.columns
        if n_keys > max_rows:
            block, word, mask = _bloom_position_sql(
                keys.columns, min(max_rows, 1 + n_keys // _KEYS_PER_BLOCK)
            )
            positions = keys.selectExpr(
                f"{block} AS _block", f"{word} AS word", f"{mask} AS bits"
            )
            words_sql = ", ".join(
                f"bit_or(IF(word = {i}, bits, 0))" for i in range(_WORDS_PER_BLOCK)
            )
            self._known = checkpoint(
                positions.groupBy("_block").agg(F.expr(f"array({words_sql}) AS _words"))
            )
            self._test = F.expr(f"_block = {block} AND (~_words[{word}] & {mask}) = 0")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives. ``df`` is scanned but not shuffled."""
        return self._sift(df, "semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``passed`` excludes."""
        return self._sift(df, "anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(self._known), self._test, how).selectExpr(
            *df.columns
        )


def anti_join_keys(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Run an exact anti join against ``keys``. Only rows that pass a ``KeyPrefilter`` are shuffled, and only once."""
    prefilter = KeyPrefilter(keys, n_keys)
    if n_keys <= max_group_rows(keys.sparkSession):
        return prefilter.rest(df)
    false_positives = checkpoint(
        join_dimension(prefilter.passed(df), keys, keys.columns, "anti")
    )
    return prefilter.rest(df).unionByName(false_positives)


def _bloom_position_sql(key: Sequence[str], n_blocks: int) -> tuple[str, str, str]:
    """Return SQL for a key's block index, word index and bit mask, each derived from a different part of its hash."""
    hash_sql = key_hash(key)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(_BITS_SET)
    )
    high_bits = f"shiftrightunsigned({hash_sql}, {6 * _BITS_SET})"
    return (
        f"({high_bits} DIV {_WORDS_PER_BLOCK}) % {n_blocks}",
        f"int({high_bits} % {_WORDS_PER_BLOCK})",
        f"({mask})",
    )
