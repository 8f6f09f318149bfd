"""Values derived from a row's key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*parts: str) -> str:
    """Return SQL that encodes a composite key as a string. Parts are length-prefixed to prevent collisions."""
    casts = [f"CAST({part} AS STRING)" for part in parts]
    return (
        "concat_ws(':', "
        + ", ".join(f"string(nvl(octet_length({expr}), -1)), {expr}" for expr in casts)
        + ")"
    )


def deterministic_tag(
    prefix: str, key: Sequence[str], seed: int, max_value: int = 1_000_000
) -> Column:
    """Return ``prefix`` followed by a number from 0 to ``max_value``, derived from a hash of the key and ``seed``.

    Unlike ``rand``, the result is stable across task retries and plan re-evaluation.
    """
    suffix_sql = (
        f"pmod(xxhash64('{int(seed)}', {', '.join(key)}), {int(max_value) + 1})"
    )
    return F.concat(F.lit(prefix), F.expr(f"CAST({suffix_sql} AS STRING)"))


def distinct_sketch(key: str, precision: int = 14) -> Column:
    """Aggregate the non-null keys into a mergeable HyperLogLog sketch.

    The default precision has a standard error below 1%, and small groups stay sparse and nearly exact. Keys are
    hashed first because the sketch would ignore an empty string.
    """
    return F.expr(
        f"hll_sketch_agg(IF({key} IS NULL, NULL, xxhash64({key})), {precision})"
    )
