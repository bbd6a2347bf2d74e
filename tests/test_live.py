"""New runs against made-up endpoints, and the endpoint as a data source."""

from __future__ import annotations

import datetime
import json
import os
import uuid

import pytest
from courtside.sources.endpoint import GameResponses
from courtside.sources.store import TableStore
from tests.builders import boxscore, comparison, header

STARTED = datetime.datetime(2025, 3, 1, 12, 0)


class Stopped(Exception):
    """The made-up endpoint breaks the run off."""


class League:
    """A made-up season: games 1 to 6, of which 3 to 6 are Final Four games.
    Every game's second request is throttled the first time."""

    def __init__(self, game, broken_from: int = 100):
        self.code, self.broken_from, self.throttled = game.game_code, broken_from, False

    def __call__(self, url: str) -> tuple:
        if self.code >= self.broken_from:
            raise Stopped(url)
        if "/Boxscore" in url and not self.throttled:
            self.throttled = True
            return 429, '{"message": "slow down"}'
        if self.code > 6:
            return 200, ""
        phase = "FINAL FOUR" if self.code >= 3 else "REGULAR SEASON"
        body = header(self.code, phase) if "/Header" in url else boxscore() if "/Box" in url else comparison()
        return 200, json.dumps(body)


def contents(store: TableStore) -> dict:
    names = ["bronze", "failure_log", "team_comparisons", "box_score_lines", "game_headers"]
    return {name: sorted(map(str, store.read(name).collect())) for name in names}


def answer(folder: str, code: int, first: tuple | None = None) -> None:
    for api in ("Header", "Boxscore", "Comparison"):
        with open(os.path.join(folder, f"{api}_E2024_{code}.json"), "w", encoding="utf-8") as file:
            json.dump(([first] if first and api == "Header" else []) + [[200, f'{{"{api}": {code}}}']], file)


def test_the_endpoint_feeds_batch_and_stream_reads(spark, scratch_dir):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    os.makedirs(folder)
    spark.dataSource.register(GameResponses)
    answer(folder, 1), answer(folder, 2, (429, None)), answer(folder, 4)
    options = {"season": "E2024", "answers": folder, "waitSeconds": 0, "gamesPerPartition": 2}
    batch = spark.read.format("game_responses").options(**options).load()
    rows = batch.collect()
    assert batch.rdd.getNumPartitions() == 2 and len({r.response_id for r in rows}) == len(rows) == 13
    assert sorted((r.attempt, r.status_code) for r in rows if r.game_code == 2) == [(1, 429), (2, 200), (2, 200), (2, 200)]
    assert {r.status_code for r in rows if r.game_code == 3} == {404}

    path = os.path.join(folder, "out")

    def stream() -> list[int]:
        query = (spark.readStream.format("game_responses").options(**options).load().writeStream.format("parquet")
                 .option("checkpointLocation", path + "-state").option("path", path).start())
        query.processAllAvailable()
        query.stop()
        return sorted(r.game_code for r in spark.read.parquet(path).where("api = 'Boxscore'").collect())

    assert stream() == [1, 2, 3, 4]
    answer(folder, 5)
    assert stream() == stream() == [1, 2, 3, 4, 5]
    with pytest.raises(Exception, match="lastGame"):
        spark.read.format("game_responses").options(season="E2024").load().collect()
