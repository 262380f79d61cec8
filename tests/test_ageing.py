"""Lifetimes on hand-worked cases, and predictions against a constant guess on batteries that the models haven't seen."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest

from cellcycles.operators.ageing import factor_effects, fade_knee, protocol_lifetime
from cellcycles.operators.analysis import impedance_fit
from cellcycles.operators.prognosis import cycle_clusters, remaining_life
from cellcycles.plans import prognosis
from tests.conftest import data_dir

LIFE = "cell_id long, cycle_no int, protocol string, discharge_ah double, charge_min double, logged_at timestamp"


def cell(cell_id, protocol, last, ended=True, minutes=40.0):
    """A made-up cell with a row every 10 cycles."""
    rows = [(cell_id, n, protocol, 1.8, minutes, datetime(2021, 1, 1)) for n in range(10, last, 10)]
    return [*rows, (cell_id, last, protocol, 1.4 if ended else 1.7, minutes, datetime(2021, 1, 1))]


def test_lifetimes_count_cells_still_running(spark):
    rows = [
        # Alive after 20: 3 of 4; after 40, with one of the rest gone at 30: 3/4 * 1/2 = 0.375.
        *cell(1, "2C - 1c ", 20), *cell(2, "2C-1C", 30, ended=False), *cell(3, "2C-1C", 40), *cell(4, "2C-1C", 60),
        *cell(5, "3C-1C", 40, minutes=40.0), *cell(6, "4C-1C", 30, minutes=30.0), *cell(7, "5C-1C", 30, minutes=31.0),
        *cell(8, "6C-1C", 50, ended=False, minutes=9.0), *cell(9, " ", 50), *cell(10, None, 50),
        (6, 31, None, float("nan"), 999.0, None), (6, 31, None, None, 999.0, None), (7, 29, "5C-1C", 1.8, float("nan"), None),
    ]
    rows += rows[:3]
    found = {r.protocol: tuple(r)[1:] for r in protocol_lifetime(spark.createDataFrame(rows, LIFE)).collect()}
    assert found == {
        "2C-1C": (4, 3, 40, 40.0, True),
        "3C-1C": (1, 1, 40, 40.0, True),  # as good as the one above, so neither is better
        "4C-1C": (1, 1, 30, 30.0, True),
        "5C-1C": (1, 1, 30, 31.0, False),
        "6C-1C": (1, 0, None, 9.0, None),
    }


def test_remaining_life_of_unseen_cells(spark):
    found = prognosis.rul_prediction(spark, os.path.join(data_dir(), "sf0.01")).toPandas()
    known = found[found.remaining.notna()]
    new, guess = known[known.held_out], known[~known.held_out].remaining.median()
    assert (new.remaining_pred - new.remaining).abs().mean() < 0.4 * (new.remaining - guess).abs().mean()
    assert not set(found[found.held_out].cell) & set(found[~found.held_out].cell)


def test_remaining_life_without_any_ended_cell(spark):
    rows = [("a", n, 1.9) for n in range(60)] + [("b", 1, None), ("c", 1, 1.0)]
    found = remaining_life(spark.createDataFrame(rows, "cell string, cycle_no int, capacity_ah double")).collect()
    assert {(r.cell, r.cycle_no, r.remaining_pred, r.remaining) for r in found} == {("a", 25, None, None), ("a", 50, None, None)}


def test_remaining_charge_of_unseen_runs(spark):
    found = prognosis.remaining_charge_prediction(spark, os.path.join(data_dir(), "sf0.1")).toPandas()
    new, guess = found[found.held_out], found[~found.held_out].remaining_ah.median()
    assert (new.remaining_pred - new.remaining_ah).abs().mean() < 0.2 * (new.remaining_ah - guess).abs().mean()


def test_capacity_of_unseen_batteries(spark):
    found = prognosis.capacity_from_cycle_features(spark, os.path.join(data_dir(), "sf0.1")).toPandas()
    new = found[found.held_out & found.capacity_ah.notna()]
    error, spread = (new.capacity_pred - new.capacity_ah).abs().mean(), (new.capacity_ah - found.capacity_ah.mean()).abs().mean()
    assert len(new) > 200 and error < 0.2 * spread


@pytest.mark.parametrize("partitions", [1, 7])
def test_clusters_don_t_depend_on_partitions(spark, partitions):
    # Three made-up kinds of cycles, one broken run and one without readings.
    rows = [(i, "charge", (i % 3) * 5.0 + i / 1000, float(i % 3)) for i in range(90)] + [(90, "charge", 1e9, 1.0), (91, "charge", None, float("nan"))]
    table = spark.createDataFrame(rows, "CycleNumber int, Profile string, a double, b double").repartition(partitions)
    found = {r.CycleNumber: (r.cluster, r.cycles, round(r.distance, 9)) for r in cycle_clusters(table, ["a", "b"], 3).collect()}
    assert len(found) == 92
    assert len({found[i][0] for i in range(3)}) == 3 and all(found[i][0] == found[i % 3][0] for i in range(90))
    again = {r.CycleNumber: (r.cluster, r.cycles, round(r.distance, 9)) for r in cycle_clusters(table.coalesce(1), ["a", "b"], 3).collect()}
    assert again == found


def test_knees_of_broken_lines(spark):
    def log(cell_id, knee, last, late=0.01):
        return [(cell_id, n, 2 - 0.001 * n - max(n - knee, 0) * late) for n in range(1, last + 1)]

    # Made up: a clear knee, one late in life, none as the fade slows down, a straight line, and too few cycles.
    rows = [*log(1, 30, 60), *log(2, 80, 100), *log(3, 30, 60, late=-0.0005), *log(4, 99, 60), *log(5, 9, 19), (6, 1, float("nan")), (7, 1, 2.0)]
    found = {r.cell_id: r for r in fade_knee(spark.createDataFrame(rows + rows[:9], "cell_id long, cycle_no int, discharge_ah double")).collect()}
    assert {c: r.cycles for c, r in found.items()} == {1: 60, 2: 100, 3: 60, 4: 60, 5: 19, 7: 1}
    # The lines meet in the knee, so it may belong to either.
    assert found[1].knee_cycle in (29, 30) and found[2].knee_cycle in (79, 80)
    assert found[1].slope_before == pytest.approx(-0.001) and found[1].slope_after == pytest.approx(-0.011)
    assert found[3].knee_cycle is found[5].knee_cycle is found[7].knee_cycle is found[7].slope_after is None


FACTORS = "cell_id long, cycle_no int, protocol string, discharge_ah double, charge_min double, rest_min double, temp_max double"


def lives_by_factors(cells, seed=3):
    """Made-up cells that live the shorter the hotter they run, a quarter of them still running."""
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(cells, 3)) * [5, 2, 4] + [40, 10, 35]
    ends = np.maximum(2, 40 * np.exp(-0.1 * (factors[:, 2] - 35) + 0.3 * rng.normal(size=cells)) // 4 * 4).astype(int)
    running = rng.random(cells) < 0.25
    rows = []
    for i, (f, end, runs) in enumerate(zip(factors.tolist(), ends.tolist(), running)):
        rows += [(i, 1, None, 1.9, *f), (i, end, None, 1.8 if runs else 1.3, f[0], float("nan"), None), (i, 101, None, 1.2, 0.0, 0.0, 0.0)][: 2 + (not runs)]
    return rows, factors, ends, running


def test_factor_effects_have_the_highest_likelihood(spark):
    rows, factors, ends, running = lives_by_factors(60)
    rows.append((99, 5, None, 1.2, 40.0, None, 30.0))  # lacks a factor
    found = {r.factor: r for r in factor_effects(spark.createDataFrame(rows + rows[:3], FACTORS)).collect()}
    z = (factors - factors.mean(axis=0)) / factors.std(axis=0)

    def likelihood(b):
        score = z @ b
        return sum(score[i] - np.log(np.exp(score[ends >= ends[i]]).sum()) for i in np.flatnonzero(~running))

    best = np.array([found[c].effect for c in ("charge_min", "rest_min", "temp_max")])
    for i in range(3):
        for away in (-1e-3, 1e-3):
            assert likelihood(best + away * np.eye(3)[i]) < likelihood(best)
        slope = likelihood(best + 1e-4 * np.eye(3)[i]) - likelihood(best - 1e-4 * np.eye(3)[i])
        assert abs(slope / 2e-4) < 1e-5
    assert found["temp_max"].hazard_ratio == pytest.approx(np.exp(best[2])) and best[2] > 0.5
    assert found["temp_max"].cells == 60 and found["temp_max"].ended == (~running).sum()


def test_factor_effects_without_a_single_maximum(spark):
    rows, *_ = lives_by_factors(20)
    same = [(*r[:4], 40.1, *r[5:]) for r in rows]
    doubled = [(*r[:4], r[4], None if r[4] is None else 2 * r[4] + 1, r[6]) for r in rows]
    # The hottest of those left always ends next.
    told = [(i, i + 2, None, 1.3, float(i * 7 % 5), float(i * 3 % 7), 90.0 - i) for i in range(20)]
    for case, cells in ((same, 20), (doubled, 20), (told, 20), ([], 0), ([(1, 1, None, 1.9, 1.0, 1.0, 1.0)], 1)):
        found = factor_effects(spark.createDataFrame(case, FACTORS)).collect()
        assert [(r.factor, r.effect, r.hazard_ratio, r.cells) for r in found] == [
            (c, None, None, cells) for c in ("charge_min", "rest_min", "temp_max")
        ]


def test_resistances_of_a_drawn_arc(spark):
    # A made-up spectrum on a circle through 0.05 and 0.17 ohm, with one wild reading; then readings on a line, and none at all.
    angles = np.linspace(0.2, 2.8, 30)
    arc = [f"({0.11 + 0.1 * np.cos(a)}{0.1 * np.sin(a) - 0.08:+}j)" for a in angles]
    texts = {"arc": [*arc, "(90.0+90.0j)", None, "(nan+nanj)"], "line": ["(0.1+0.1j)", "(0.2+0.2j)", "(0.3+0.3j)"], "none": [None, "x"]}
    rows = [(path, n, text, day) for path, found in texts.items() for n, text in enumerate(found) for day in (1, 2)]
    samples = spark.createDataFrame(rows, "source_path string, line_no long, battery_impedance string, ingested_at int")
    runs = spark.createDataFrame([("arc", 0, 5), ("line", 1, 6), ("none", 2, 7), ("empty", 3, 8)], "source_path string, Idx int, seq long")
    lines = spark.createDataFrame([(5, "(0.05+0j)", "( (0.12+0.0j) ohm"), (6, None, "?"), (7, None, None), (8, None, None)], "seq long, re string, rct string")
    found = {r.path: tuple(r)[2:] for r in impedance_fit(samples, runs, lines).collect()}
    assert found["arc"] == pytest.approx((30, 0.05, 0.12, 0.05, 0.12), abs=1e-9)
    assert found["line"] == (3, None, None, None, None) and found["none"] == (0, None, None, None, None) and len(found) == 3
