"""Quality rules with adaptive thresholds per language and source.

Typical values vary by group: German words are long, and programming forums are full of symbols. Each signal therefore
gets a quantile sketch per language and source, and a document is rejected if it is an outlier within its own group.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import sketches
from tablewarden.llm.documents import (
    TEXT_HASH_SQL,
    WORDS_SQL,
    sql_let,
    read_table,
    prepare_texts,
)
from tablewarden.operators.joins import broadcast_if_small, join_dimension, union_all
from tablewarden.session import checkpoint_and_count, spool

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_GROUP_COLUMNS = ("lang", "source")
_GROUPING_LEVELS = {
    "own": (*_GROUP_COLUMNS, "signal"),
    "language": ("lang", "signal"),
    "corpus": ("signal",),
}
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Signal:
    """A ratio of per-document counts. ``min_spread`` prevents low-variance groups from rejecting tiny deviations."""

    sql: str
    min_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("try_divide(word_chars, n_words)", 0.3, two_sided=True),
    "symbols": Signal("try_divide(n_symbols, n_words)", 0.02),
    "duplicate_lines": Signal("try_divide(n_dup_lines, n_lines)", 0.07),
    "capitals": Signal("try_divide(n_capitals, word_chars)", 0.04),
    "digits": Signal("try_divide(n_digits, word_chars)", 0.05),
}


def quality_verdicts(
    spark: SparkSession, source: str, tolerance: float = 6.0
) -> DataFrame:
    """Evaluate each document's quality relative to others with the same language and source."""
    return evaluate_quality(read_table(spark, source), tolerance=tolerance).drop(
        "text_hash"
    )


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    tolerance: float = 6.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return one row per document with its counts, ``base_failed``, ``kept`` and the signals flagged as ``outliers``.

    The base rule rejects documents with fewer than ``MIN_WORDS`` words (including null and empty texts) or more than
    ``MAX_REPEAT_PERCENT`` percent of words in repeated n-grams. Other documents are kept unless a signal falls outside
    the inclusive bounds from ``compute_thresholds``. A null ``lang`` or ``source`` is treated as "".
    """
    text_stats = spool(compute_text_stats(docs))
    ratios_sql = ", ".join(
        f"'{name}', {signal.sql}" for name, signal in signals.items()
    )
    signal_values = text_stats.selectExpr(
        *_GROUP_COLUMNS, f"stack({len(signals)}, {ratios_sql}) AS (signal, value)"
    )
    thresholds = compute_thresholds(
        spool(sketches.sketch(signal_values, [*_GROUP_COLUMNS, "signal"], "value")),
        signals,
        tolerance,
        min_group_size,
    )
    group_thresholds = thresholds.groupBy(*_GROUP_COLUMNS).agg(
        *(
            F.expr(f"max(IF(signal = '{name}', {bound}, NULL)) AS {name}_{bound}")
            for name in signals
            for bound in ("low", "high")
        )
    )
    outliers_sql = ", ".join(
        f"IF({signal.sql} NOT BETWEEN {name}_low AND {name}_high, '{name}', NULL)"
        for name, signal in signals.items()
    )
    evaluated = join_dimension(
        text_stats,
        broadcast_if_small(*checkpoint_and_count(group_thresholds)),
        _GROUP_COLUMNS,
    ).selectExpr(
        "*",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
        f"array_compact(array({outliers_sql})) AS outliers",
    )
    passes_checks_sql = "NOT base_failed AND size(outliers) = 0 AS kept"
    return evaluated.selectExpr(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_checks_sql,
        "outliers",
        "text_hash",
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality signals in a single pass over the texts.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """

    def char_count_sql(char_class: str) -> str:
        return f"length(solid) - length(regexp_replace(solid, r'{char_class}+', ''))"

    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(solid)",
        "n_symbols": char_count_sql("[#*$%&|<>]"),
        "n_capitals": char_count_sql(r"\p{Lu}"),
        "n_digits": char_count_sql("[0-9]"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
    }
    fields_sql = ", ".join(
        f"CAST({sql} AS BIGINT) AS {name}" for name, sql in count_exprs.items()
    )
    lines_sql = r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')"
    stats_sql = sql_let(
        f"array(struct({fields_sql}))",
        words=WORDS_SQL,
        solid="concat_ws('', words)",
        lines=lines_sql,
    )
    texts = prepare_texts(
        docs,
        *(
            f"nvl(CAST({column} AS STRING), '') AS {column}"
            for column in _GROUP_COLUMNS
        ),
    )
    return texts.selectExpr(
        "doc_id", TEXT_HASH_SQL, *_GROUP_COLUMNS, f"inline({stats_sql})"
    )


def compute_thresholds(
    signal_sketches: DataFrame,
    signals: Mapping[str, Signal],
    tolerance: float,
    min_group_size: int,
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds for each ``lang``, ``source`` and ``signal`` in ``signal_sketches``.

    Thresholds lie ``tolerance`` spreads from the median. The spread is twice the distance to the nearer quartile, so it
    is robust to outliers or duplicates that make up less than half of a group. Unlike a percentile cutoff, this drops
    nothing from a clean source. Groups with fewer than ``min_group_size`` documents fall back to the merged sketch for
    their language, then to the corpus-wide sketch.
    """
    sketches_by_level = union_all(
        signal_sketches.selectExpr(f"'{level}' AS level", *keys, "bucket", "n")
        for level, keys in _GROUPING_LEVELS.items()
    )
    quartiles = spool(
        sketches.estimate_quantiles(
            sketches_by_level,
            ["level", *_GROUPING_LEVELS["own"]],
            {"q1": 0.25, "q2": 0.5, "q3": 0.75},
        )
    )
    group_stats = quartiles.filter("level = 'own'").selectExpr(*_GROUPING_LEVELS["own"])
    for level, keys in _GROUPING_LEVELS.items():
        stats_sql = (
            f"struct(q2 AS median, 2 * least(q2 - q1, q3 - q2) AS spread) AS {level}"
        )
        eligible_quartiles = quartiles.filter(
            f"level = '{level}' AND (n >= {min_group_size} OR level = 'corpus')"
        )
        group_stats = join_dimension(
            group_stats, eligible_quartiles.selectExpr(*keys, stats_sql), keys
        )

    settings_sql = ", ".join(
        f"'{name}', struct({signal.min_spread}D AS min_spread, {signal.two_sided} AS two_sided)"
        for name, signal in signals.items()
    )
    resolved_stats = group_stats.selectExpr(
        "*",
        "coalesce(own, language, corpus) AS shape",
        f"map({settings_sql})[signal] AS setting",
    )
    max_deviation_sql = f"{tolerance}D * greatest(shape.spread, setting.min_spread)"
    lower_bound_sql = (
        f"IF(setting.two_sided, shape.median - {max_deviation_sql}, 0) AS low"
    )
    return resolved_stats.selectExpr(
        *_GROUP_COLUMNS,
        "signal",
        lower_bound_sql,
        f"shape.median + {max_deviation_sql} AS high",
    )


def _repeated_word_count_sql() -> str:
    """Build SQL counting the ``words`` in repeated n-grams. Only texts with a duplicate hash are compared exactly."""
    starts_sql = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    ngram_sql = ", ".join(f"words[i + {k}]" for k in range(REPEAT_WINDOW))
    exact_count_sql = sql_let(
        f"aggregate(transform(repeats, (i, k) -> least({REPEAT_WINDOW}, i - get(repeats, k - 1))), 0, (a, b) -> a + b)",
        windows=f"sort_array(transform({starts_sql}, i -> struct(concat_ws(' ', {ngram_sql}) AS phrase, i AS start)))",
        repeats="""sort_array(filter(windows,
            (w, k) -> w.phrase <=> get(windows, k - 1).phrase OR w.phrase <=> get(windows, k + 1).phrase).start)""",
    )
    n_hashes_sql = (
        f"size(array_distinct(transform({starts_sql}, i -> xxhash64({ngram_sql}))))"
    )
    return f"IF(size(words) <= {REPEAT_WINDOW} OR {n_hashes_sql} > size(words) - {REPEAT_WINDOW}, 0, {exact_count_sql})"
