"""The endpoint's responses as a Spark data source, for batch and stream reads.

After ``spark.dataSource.register(GameResponses)``::

    spark.read.format("game_responses").options(season="E2025", lastGame=300).load()
    spark.readStream.format("game_responses").options(season="E2025", answers=folder).load()

Every partition requests a block of games, with the retries of
:mod:`courtside.sources.fetch`.  A stream's offset is the next game code; it is
kept in the query's checkpoint, so a restarted query goes on with the game after
the last finished batch.  An interrupted batch is requested again as a whole:
append its rows by ``response_id``, which depends on the request alone.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from types import SimpleNamespace

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from courtside.sources.fetch import FETCHED, Transport, game_responses, http_transport

APIS = "Header,Boxscore,Comparison"


class FolderTransport:
    """Answers from a folder shared by all executors, one JSON file a request.

    ``<api>_<season>_<game code>.json`` holds the answers in turn as a list of
    [status, body]; the last one is repeated.  A request without a file is not found.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.asked: dict[str, int] = {}

    def __call__(self, url: str) -> tuple:
        api, _, query = url.rsplit("/", 1)[1].partition("?")
        parts = dict(part.split("=", 1) for part in query.split("&"))
        path = os.path.join(self.folder, f"{api}_{parts['seasoncode']}_{parts['gamecode']}.json")
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as file:
            answers = json.load(file)
        turn = self.asked.get(url, 0)
        self.asked[url] = turn + 1
        return tuple(answers[min(turn, len(answers) - 1)])

    def last_game(self, season: str) -> int:
        """The greatest game code with an answer, or 0."""
        codes = [name[:-5].rsplit("_", 1)[1] for name in os.listdir(self.folder) if f"_{season}_" in name]
        return max(map(int, codes), default=0)


class GameBlock(InputPartition):
    """Games ``first`` to ``last``, both included."""

    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


def response_id(*request) -> int:
    """A number that stands for one request of one attempt."""
    digest = hashlib.blake2b("\0".join(map(str, request)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


class _Games:
    """Options of a read, its blocks of games and their responses."""

    def __init__(self, options: dict):
        self.season = options["season"]
        self.run = options.get("run", "live")
        self.base = options.get("baseurl", "https://stats.example.invalid/api")
        self.first = int(options.get("firstgame", 1))
        self.last = int(options["lastgame"]) if "lastgame" in options else None
        self.block = int(options.get("gamesperpartition", 25))
        self.wait = float(options.get("waitseconds", 60))
        self.answers = options.get("answers")
        if self.last is None and not self.answers:
            raise ValueError("option lastGame is needed where no folder of answers tells the last game")

    def transport(self) -> Transport:
        return FolderTransport(self.answers) if self.answers else http_transport()

    def known(self) -> int:
        """The last game there is to request at this moment."""
        return self.last if self.last is not None else FolderTransport(self.answers).last_game(self.season)

    def blocks(self, first: int, end: int) -> list[GameBlock]:
        return [GameBlock(code, min(code + self.block, end) - 1) for code in range(first, end, self.block)]

    def responses(self, block: GameBlock) -> Iterator[tuple]:
        apis = APIS.split(",")
        for code in range(block.first, block.last + 1):
            urls = [f"{self.base}/{api}?gamecode={code}&seasoncode={self.season}" for api in apis]
            game = SimpleNamespace(run_stamp=self.run, season_code=self.season, game_code=code, apis=apis, urls=urls)
            for row in game_responses(game, self.transport(), None, self.wait):
                yield response_id(*row[:5]), *row


class _BatchReader(DataSourceReader):
    def __init__(self, games: _Games):
        self.games = games

    def partitions(self) -> list[GameBlock]:
        return self.games.blocks(self.games.first, self.games.known() + 1)

    def read(self, partition: GameBlock) -> Iterator[tuple]:
        return self.games.responses(partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, games: _Games):
        self.games = games

    def initialOffset(self) -> dict:
        return {"game": self.games.first}

    def latestOffset(self) -> dict:
        return {"game": max(self.games.first, self.games.known() + 1)}

    def partitions(self, start: dict, end: dict) -> list[GameBlock]:
        return self.games.blocks(start["game"], end["game"])

    def read(self, partition: GameBlock) -> Iterator[tuple]:
        return self.games.responses(partition)


class GameResponses(DataSource):
    """Options: ``season``; ``firstGame`` (1) and ``lastGame``; ``baseUrl``, or
    ``answers``, a folder read by :class:`FolderTransport`; ``run``, the run's
    stamp; ``gamesPerPartition`` (25); ``waitSeconds`` before a retry (60).

    Rows have the columns of the response log."""

    @classmethod
    def name(cls) -> str:
        return "game_responses"

    def schema(self) -> str:
        return f"response_id long, {FETCHED}"

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(_Games(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(_Games(self.options))
