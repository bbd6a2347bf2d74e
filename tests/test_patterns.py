"""Searches over whole tables against plain comparisons of everything with everything."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest

from courtside import jobs
from courtside.operators.lineups import starting_groups
from courtside.operators.same_person import duplicate_players, near_names
from courtside.operators.skyline import skyline
from courtside.schemas import  SEASON_STAT_METRICS
from tests.conftest import data_root


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    names = {"".join(rng.choice("AB") for _ in range(rng.randrange(1, 7))) for _ in range(60)}
    base = ["MARTINEZ, JOSÉ", "O'NEIL, S", "VAN DER BERG, A"]
    names |= {b[:i] + rng.choice(["", "X", "XY"]) + b[i + rng.randrange(3):] for b in base for i in range(len(b))}
    found = near_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a, b in combinations(sorted(names), 2) if distance(a, b) <= 2)


@pytest.mark.parametrize("group", [8192, 60])
def test_unbeaten_seasons_equal_a_comparison_of_all_rows(spark, group):
    averages = jobs.season_averages(spark, os.path.join(data_root(), "odd"))
    averages = averages.union(averages.limit(40).replace(averages.first().player_id, "COPY")).persist()
    rows = averages.collect()
    value = {r: tuple(float("-inf") if r[m] is None else r[m] for m in SEASON_STAT_METRICS) for r in rows}
    expected = [r for r in rows if not any(
        v != value[r] and all(x >= y for x, y in zip(v, value[r])) for v in set(value.values()))]
    assert sorted(map(str, skyline(averages, SEASON_STAT_METRICS, group).collect())) == sorted(map(str, expected))
    assert skyline(averages.limit(0), SEASON_STAT_METRICS).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_starting_groups_equal_counts_of_all_sets(spark, folder):
    lines = spark.read.parquet(os.path.join(data_root(), folder, "box_score_lines.parquet")).where(
        "season_code in ('E2020', 'E2024')")
    games: dict = {}
    for r in lines.where("is_starter = 1 and team_id is not null").collect():
        games.setdefault((r.season_code, r.team_id.strip()), {}).setdefault(r.game_id, set()).add(r.player_id)
    expected = set()
    for team, held in games.items():
        for size in range(2, 6):
            counts: dict = {}
            for starters in held.values():
                for players in combinations(sorted(starters), size):
                    counts[players] = counts.get(players, 0) + 1
            expected |= {(*team, p, size, n, len(held), n / len(held)) for p, n in counts.items() if 2 * n >= len(held)}
    assert expected and {(r[0], r[1], tuple(r[2]), *r[3:]) for r in starting_groups(lines).collect()} == expected
