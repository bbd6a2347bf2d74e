"""Column helpers on small literal inputs."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from courtside.functions import scalars


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_game_id_pads_to_three_digits_and_keeps_longer_codes(spark):
    assert one(spark, scalars.game_id(F.lit("E2025"), F.lit(7))) == "E2025_007"
    assert one(spark, scalars.game_id(F.lit("E2025"), F.lit(1234))) == "E2025_1234"


def test_game_code_is_numeric(spark):
    assert one(spark, scalars.game_code_of(F.lit("E2025_1000"))) == 1000
    assert one(spark, scalars.game_code_of(F.lit("E2025_999"))) == 999
    assert one(spark, scalars.game_code_of(F.lit("E2025"))) is None
    assert one(spark, scalars.game_code_of(F.lit("E2025_x1"))) is None


def test_season_of_date(spark):
    cases = {datetime.date(2025, 8, 31): "E2024", datetime.date(2025, 9, 1): "E2025",
             datetime.date(2026, 1, 1): "E2025"}
    for day, season in cases.items():
        assert one(spark, scalars.season_of_date(F.lit(day))) == season


def test_phase_label_and_bucket(spark):
    cases = {
        "REGULAR SEASON GROUP A": ("RegularSeason", "RegularSeason"),
        "REGULAR  SEASON": ("Regular", "RegularSeason"),
        "TOP 32": ("Top32", "Top16"),
        "LAST 32": ("Last32", "Top32"),
        "PLAY-IN": ("Play-in", "Playoff"),
        "FINAL FOUR": ("FinalFour", "FinalFour"),
        "FINAL": ("Final", None),
        "FINALFOUR": ("Finalfour", None),
        "FRIENDLY": ("Friendly", None),
    }
    for raw, (label, bucket) in cases.items():
        assert one(spark, scalars.phase_label(F.lit(raw))) == label
        assert one(spark, scalars.phase_bucket(scalars.phase_label(F.lit(raw)))) == bucket
    assert one(spark, scalars.stored_phase(F.lit("REGULAR  SEASON"))) == "REGULAR"


def test_minutes_to_seconds(spark):
    assert one(spark, scalars.minutes_to_seconds(F.lit("20:07"))) == 1207
    assert one(spark, scalars.minutes_to_seconds(F.lit("5:30"))) == 330
    assert one(spark, scalars.minutes_to_seconds(F.lit("20:75"))) is None
    assert one(spark, scalars.minutes_to_seconds(F.lit("DNP"))) is None


def test_mean_half_up_is_exact(spark):
    # 0.285 cannot be held as a binary fraction; the integer recipe rounds up.
    assert one(spark, scalars.mean_half_up(F.lit(57), F.lit(200))) == 0.29
    assert one(spark, scalars.mean_half_up(F.lit(1), F.lit(8))) == 0.13
    assert one(spark, scalars.mean_half_up(F.lit(0), F.lit(0))) is None


def test_elapsed_label(spark):
    start = F.lit(datetime.datetime(2025, 1, 1, 0, 0, 0)).cast("timestamp_ntz")
    end = F.lit(datetime.datetime(2025, 1, 1, 0, 12, 0)).cast("timestamp_ntz")
    assert one(spark, scalars.elapsed_label(start, end)) == "12.0 minutes"


def test_run_stamp_and_compact_date(spark):
    ts = F.lit(datetime.datetime(2025, 11, 20, 3, 0, 7)).cast("timestamp_ntz")
    assert one(spark, scalars.run_stamp(ts)) == "20251120_030007"
    assert one(spark, scalars.compact_date(F.lit("03/10/2025"))) == "20251003"
    assert one(spark, scalars.compact_date(F.lit("2025-10-03"))) is None
