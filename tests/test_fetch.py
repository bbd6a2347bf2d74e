"""The parallel fetch loop: retries, attempt numbering and a log round trip."""

from __future__ import annotations

import os

from courtside import jobs
from courtside.plans.response_log import ResponseLog
from tests.conftest import data_root


class FlakyTransport:
    """Made-up endpoint: the first call of every game is throttled, every
    later call answers a tiny JSON body."""

    def __init__(self):
        self.calls = 0

    def __call__(self, url):
        self.calls += 1
        if self.calls == 1:
            return 429, '{"message": "Too many requests"}'
        return 200, '{"ok": true}'


def test_replaying_the_log_reproduces_it(spark):
    folder = os.path.join(data_root(), "sf0.001")
    cols = ["run_stamp", "season_code", "game_code", "api", "attempt", "url", "status_code",
            "body", "fetched_at"]
    fetched = jobs.fetch_responses(spark, folder).select(*cols).toPandas()
    logged = (spark.read.parquet(os.path.join(folder, "api_responses.parquet"))
              .dropDuplicates(["response_id"]).select(*cols).toPandas())
    key = lambda df: sorted(map(tuple, df.astype(str).values))
    assert key(fetched) == key(logged)


def test_fetched_log_feeds_the_ingest(spark):
    folder = os.path.join(data_root(), "sf0.001")
    runs = spark.read.parquet(os.path.join(folder, "ingest_runs.parquet"))
    fetched = jobs.fetch_responses(spark, folder)
    accepted = ResponseLog(fetched, runs).accepted_attempts().count()
    assert accepted == jobs.accepted_attempts(spark, folder).count()
