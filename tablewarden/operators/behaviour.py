"""Anomaly scoring of each login's daily edits against its historical baseline.

Each component score approximates the negative log probability of a day at least that extreme, so the components
are additive. Scoring is one-sided: activity below the baseline is never anomalous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import to_local_timestamp
from tablewarden.operators.joins import join_dimension
from tablewarden.session import checkpoint, checkpoint_and_count

OFFICE_HOURS = (7, 19)

# Smooth each login's baseline with this many days of the global average to avoid overfitting a short history.
PRIOR_DAYS = 5

# Assumed correlation between a day's changes. They are grouped in transactions, so they are not independent samples.
CORRELATION = 0.2

# Variance floor for log daily volume, so that a login with constant volume is not flagged for one extra row.
MIN_VARIANCE = 0.1

_BASELINE_METRICS = {
    "volume": "ln(n_changes)",
    "squares": "pow(ln(n_changes), 2)",
    "deletes": "n_deletes / n_changes",
    "off_hours": "n_off_hours / n_changes",
}


def aggregate_daily_activity(entries: DataFrame, time_zone: str) -> DataFrame:
    """Compute ``n_changes``, ``n_deletes`` and ``n_off_hours`` per ``username`` and local ``change_date``."""
    start_hour, end_hour = OFFICE_HOURS
    local_time_df = entries.withColumn(
        "clock", to_local_timestamp("changed_on", time_zone)
    )
    return local_time_df.groupBy("username", F.expr("date(clock) AS change_date")).agg(
        F.expr("count(*) AS n_changes"),
        F.expr("count_if(lower(action) = 'delete') AS n_deletes"),
        F.expr(
            f"count_if(weekday(clock) >= 5 OR hour(clock) < {start_hour} OR hour(clock) >= {end_hour}) AS n_off_hours"
        ),
    )


def score_daily_anomalies(daily_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``history_days``, ``usual_changes``, ``score`` and ``reason``, using only ``history_df`` for the baselines."""
    user_totals = history_df.groupBy("username").agg(
        F.expr("count(*) AS days"),
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in _BASELINE_METRICS.items()),
    )
    user_totals, total_days, *metric_totals = checkpoint_and_count(
        user_totals, "sum(days)", *(f"sum({name})" for name in _BASELINE_METRICS)
    )
    # A pseudocount of 0.5 keeps the rates strictly between 0 and 1, even with no history.
    priors = {
        name: (total + 0.5) / (total_days + 1)
        for name, total in zip(_BASELINE_METRICS, metric_totals)
    }
    baseline_df = join_dimension(daily_df, user_totals, ["username"]).selectExpr(
        *daily_df.columns,
        "nvl(days, 0) AS history_days",
        *(
            f"(nvl({n}, 0) + {PRIOR_DAYS * priors[n]!r}D) / (nvl(days, 0) + {PRIOR_DAYS}) AS usual_{n}"
            for n in _BASELINE_METRICS
        ),
    )
    variance = f"greatest(usual_squares - pow(usual_volume, 2), {MIN_VARIANCE})"
    scores_df = baseline_df.selectExpr(
        *daily_df.columns,
        "history_days",
        "round(exp(usual_volume), 2) AS usual_changes",
        f"pow(greatest(ln(n_changes) - usual_volume, 0), 2) / (2 * {variance}) AS volume",
        f"{_rate_anomaly_score_sql('deletes')} AS deletes",
        f"{_rate_anomaly_score_sql('off_hours')} AS off_hours",
    )
    return scores_df.selectExpr(
        "* EXCEPT (volume, deletes, off_hours)",
        "round(volume + deletes + off_hours, 2) AS score",
        """CASE greatest(volume, deletes, off_hours) WHEN 0 THEN 'none' WHEN volume THEN 'volume'
                WHEN deletes THEN 'deletes' ELSE 'off_hours' END AS reason""",
    )


def rank_by_score(scored_df: DataFrame) -> DataFrame:
    """Add ``review_rank`` by descending score; ties share a rank. Only the few distinct rounded scores are sorted."""
    scored_df = checkpoint(scored_df)
    ranks = (
        scored_df.groupBy("score")
        .count()
        .selectExpr(
            "score", "1 + sum(count) OVER (ORDER BY score DESC) - count AS review_rank"
        )
    )
    return join_dimension(scored_df, ranks, ["score"]).selectExpr(
        *scored_df.columns, "review_rank"
    )


def _rate_anomaly_score_sql(metric: str) -> str:
    """Return SQL for the binomial tail exponent: effective sample size times KL divergence from the baseline rate."""
    observed = f"(n_{metric} / n_changes)"
    baseline = f"usual_{metric}"
    n_effective = f"n_changes / (1 + {CORRELATION}D * (n_changes - 1))"
    divergence = f"{observed} * ln({observed} / {baseline}) + nvl((1 - {observed}) * ln((1 - {observed}) / (1 - {baseline})), 0)"
    return f"IF({observed} > {baseline}, {n_effective} * ({divergence}), 0)"
