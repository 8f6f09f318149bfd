"""Tests for sketch error bounds, the wage fund regression and login anomaly detection."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tablewarden.plans import forensics, history, staffing
from tests.seeds import E5, D, change
from tests.support import read_store, write_store


def assert_close(estimate: int, distinct_values: set) -> None:
    assert abs(estimate - len(distinct_values)) <= max(2, 0.05 * len(distinct_values))


def test_approx_headcount(on_every_store):
    def check(spark, source, _target):
        staff = defaultdict(list)
        for row in read_store(source)["employment"]:
            staff[row["dept_name"]].append(row["fio"])
        result = staffing.approx_headcount(spark, source).collect()
        assert {row.dept_name: row.n_assignments for row in result} == {
            name: len(v) for name, v in staff.items()
        }
        for row in result:
            assert_close(row.n_people, set(staff[row.dept_name]))

    on_every_store(check)


def test_approx_people_changed(on_every_store):
    def check(spark, source, _target):
        people_by_week = defaultdict(set)
        people_to_date = set()
        for row in read_store(source)["employment_changes"]:
            day = row["changed_on"].date()
            changed_people = {
                image["fio"] for image in (row["old_row"], row["new_row"]) if image
            }
            people_by_week[day - timedelta(days=day.weekday())] |= changed_people - {
                None
            }
        result = sorted(history.approx_people_changed(spark, source).collect())
        assert [row.week_start for row in result] == sorted(people_by_week)
        for row in result:
            people_to_date |= people_by_week[row.week_start]
            assert_close(row.people_in_week, people_by_week[row.week_start])
            assert_close(row.people_to_date, people_to_date)

    on_every_store(check)


def test_approx_workload_quantiles(on_every_store):
    def check(spark, source, _target):
        tables, totals = read_store(source), Counter()
        dept_heads = {row["head_fio"] for row in tables["departments"]}
        for row in tables["employment"]:
            totals[row["fio"]] += row["share"]
        result = staffing.approx_workload_quantiles(spark, source).collect()
        assert len(result) == 6 * len({fio in dept_heads for fio in totals})
        for row in result:
            workloads = [
                total
                for fio, total in totals.items()
                if (fio in dept_heads) == row.is_head
            ]
            assert row.n_people == len(workloads) and row.workload in workloads
            assert 100 * sum(total <= row.workload for total in workloads) >= (
                row.percent - 0.5
            ) * len(workloads)
            assert 100 * sum(total < row.workload for total in workloads) <= (
                row.percent + 0.5
            ) * len(workloads)

    on_every_store(check)


@pytest.mark.parametrize(
    "posts",
    [
        [(i % 7, i * i % 11) for i in range(40)],
        [(i, 2 * i + 1) for i in range(40)],
        [(5, i % 4) for i in range(40)],
        [(0, 0)] * 3,
        [(3, 2)],
        [],
    ],
    ids=["independent", "collinear", "constant_plan", "all_zero", "one_row", "no_rows"],
)
def test_wage_fund_model_matches_least_squares_fit(spark, tmp_path, posts):
    funds = [D(random.Random(i).randrange(10**11)) / 100 for i in range(len(posts))]
    rows = [
        ("H", i, "Head", D(total) / 10, funds[i], D(filled) / 10)
        for i, (total, filled) in enumerate(posts)
    ]
    predictions = sorted(
        staffing.wage_fund_model(
            spark, write_store(tmp_path, {"departments": rows})
        ).collect()
    )
    design_matrix = np.array([(1, *pair) for pair in posts], dtype=float).reshape(-1, 3)
    expected = (
        design_matrix @ np.linalg.lstsq(design_matrix, np.array(funds, dtype=float))[0]
    )
    assert [row.expected_fund for row in predictions] == pytest.approx(
        expected.tolist(), rel=1e-9
    )


def test_injected_anomalies_rank_above_normal_activity(spark, tmp_path):
    # Synthetic activity profiles: each login has a typical hour and daily volume.
    profiles = {
        "night_job": (1, 60),
        "busy": (10, 80),
        **{f"clerk{i}": (10, 3) for i in range(30)},
    }
    weekdays = [
        day
        for i in range(120)
        if (day := datetime(2024, 10, 1, tzinfo=UTC) + timedelta(i)).weekday() < 5
    ]
    rng = random.Random(3)

    def generate_events(days):
        return [
            (login, day + timedelta(hours=hour), rng.random() < 0.1)
            for day in days
            for login, (hour, volume) in profiles.items()
            for _ in range(round(volume * rng.uniform(0.5, 1.5)))
        ]

    anomaly_profiles = {
        "clerk1": (10, 70, False),
        "clerk2": (1, 4, False),
        "clerk3": (10, 6, True),
    }
    anomalies = [
        (login, weekdays[-1] + timedelta(hours=hour), is_delete)
        for login, (hour, volume, is_delete) in anomaly_profiles.items()
        for _ in range(volume)
    ]
    baseline = enumerate(generate_events(weekdays[:60]))
    recent = enumerate(generate_events(weekdays[60:-1]) + anomalies)
    tables = {
        "audit_log": [
            (i, login, "delete" if is_delete else "update", "", ts)
            for i, (login, ts, is_delete) in baseline
        ],
        "employment_changes": [
            change(i, E5, None if is_delete else E5, ts, login)
            for i, (login, ts, is_delete) in recent
        ],
    }
    ranked = (
        forensics.login_anomaly_scores(spark, write_store(tmp_path, tables))
        .orderBy("review_rank")
        .collect()
    )

    expected_reasons = {"clerk1": "volume", "clerk2": "off_hours", "clerk3": "deletes"}
    assert {row.username: row.reason for row in ranked[:3]} == expected_reasons
    assert all(
        row.review_rank == 1 + sum(other.score > row.score for other in ranked)
        for row in ranked
    )


def test_daily_anomaly_scores_are_finite(on_every_store):
    def check(spark, source, _target):
        daily_scores = forensics.login_anomaly_scores(spark, source).collect()
        change_seqs = {row["seq"] for row in read_store(source)["employment_changes"]}
        assert sum(row.n_changes for row in daily_scores) == len(change_seqs)
        assert all(0 <= row.score < 1000 for row in daily_scores)

    on_every_store(check)
