"""Scalar Column helpers: identifiers, labels, dates, times and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Phase buckets of the run audit: the first case-sensitive prefix match of the
# phase label wins; labels matching none are "unknown".
PHASE_BUCKETS = [
    ("RegularSeason", ["Reg"]),
    ("Top32", ["Last32"]),
    ("Top16", ["Top", "Last16", "Eight"]),
    ("Playoff", ["Play"]),
    ("FinalFour", ["FinalFour"]),
    ("QuarterFinals", ["Quarter"]),
    ("SemiFinals", ["Semi"]),
    ("Finals", ["Finals"]),
]

# Audit counter column of each bucket, in audit-record order.
BUCKET_COUNTERS = [
    ("RegularSeason", "number_of_regular_season_games"),
    ("Top32", "number_of_top32_games"),
    ("Top16", "number_of_top16_games"),
    ("Playoff", "number_of_playoff_games"),
    ("FinalFour", "number_of_final_four_games"),
    ("QuarterFinals", "number_of_quarter_finals_games"),
    ("SemiFinals", "number_of_semi_finals_games"),
    ("Finals", "number_of_finals_games"),
]

REGULAR_SEASON = "REGULARSEASON"


def game_id(season_code: ColumnOrName, game_code: ColumnOrName) -> Column:
    """``E2025`` and 7 give ``E2025_007``; longer codes are kept whole."""
    return F.format_string("%s_%03d", _c(season_code), _c(game_code))


def integer_text(text: ColumnOrName) -> Column:
    """The integer a text of optional sign and digits spells, else null."""
    t = _c(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def game_code_of(game_id_col: ColumnOrName) -> Column:
    """Numeric game code: the integer after the first ``_`` of a game id."""
    return integer_text(F.split_part(_c(game_id_col), F.lit("_"), F.lit(2)))


def season_prefix(game_id_col: ColumnOrName) -> Column:
    """The part of a game id before the first ``_``."""
    return F.substring_index(_c(game_id_col), "_", 1)


def matchup(code_a: ColumnOrName, code_b: ColumnOrName) -> Column:
    """``<a>-<b>``; null when either side is null."""
    return F.concat(_c(code_a), F.lit("-"), _c(code_b))


def strip_blanks(text: ColumnOrName) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def phase_label(raw_phase: ColumnOrName) -> Column:
    """Lower-case, split on single spaces, capitalise and join the first two
    tokens: ``REGULAR SEASON`` gives ``RegularSeason``, ``PLAY-IN`` gives
    ``Play-in`` and a double space leaves ``Regular``."""
    tokens = F.split(F.lower(_c(raw_phase)), " ", -1)
    return F.array_join(F.transform(F.slice(tokens, 1, 2), lambda t: F.initcap(t)), "")


def stored_phase(raw_phase: ColumnOrName) -> Column:
    """The phase as stored in the flat tables: the upper-cased label."""
    return F.upper(phase_label(raw_phase))


def phase_bucket(label: ColumnOrName) -> Column:
    """Audit bucket of a phase label, or null when no prefix matches."""
    lab = _c(label)
    expr = None
    for bucket, prefixes in PHASE_BUCKETS:
        cond = None
        for prefix in prefixes:
            c = lab.startswith(prefix)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr


def season_of_date(date_col: ColumnOrName) -> Column:
    """``E`` plus the season's starting year: September to December belong to
    that year, other months to the year before."""
    d = _c(date_col)
    year = F.year(d) - F.when(F.month(d) < 9, 1).otherwise(0)
    return F.concat(F.lit("E"), year.cast("string"))


def played_minutes(raw_minutes: ColumnOrName) -> Column:
    """``DNP`` (did not play) becomes null; anything else is kept."""
    return F.nullif(_c(raw_minutes), F.lit("DNP"))


def minutes_to_seconds(minutes: ColumnOrName) -> Column:
    """Seconds of an ``M:SS`` or ``MM:SS`` text, null for anything else."""
    m = _c(minutes)
    ok = m.rlike(r"^[0-9]{1,2}:[0-5][0-9]$")
    mins = F.split_part(m, F.lit(":"), F.lit(1)).try_cast("long")
    secs = F.split_part(m, F.lit(":"), F.lit(2)).try_cast("long")
    return F.when(ok, mins * 60 + secs)


def request_url(base: ColumnOrName, api: ColumnOrName, game_code: ColumnOrName,
                season_code: ColumnOrName) -> Column:
    """``<base>/<api>?gamecode=<code>&seasoncode=<season>``."""
    return F.format_string("%s/%s?gamecode=%d&seasoncode=%s", _c(base), _c(api),
                           _c(game_code), _c(season_code))


def mean_half_up(total: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Exact mean of integers rounded half away from zero, as a double.

    Works on the integer sum and count, so no binary fraction ever decides a
    tie: ``(2 * 10^p * |sum| + count) div (2 * count)``.
    """
    s, n = _c(total).cast("long"), _c(count).cast("long")
    scale = 10 ** places
    mag = F.floor((F.abs(s) * (2 * scale) + n) / (n * 2)).cast("long")
    return F.when(n > 0, (F.signum(s) * mag).cast("double") / F.lit(float(scale)))


# Ratios are carried as decimals with 28 fractional digits; a mean that lies
# within 1e-20 below a rounding tie is a tie, which is exact whenever the
# group's attempt counts have a least common multiple times group size below
# about 1e17.
RATIO_TYPE = "decimal(38,28)"
_TIE_NUDGE = "0.00000000000000000001"


def exact_ratio(made: ColumnOrName, attempted: ColumnOrName) -> Column:
    """``made / attempted`` for positive attempts with a non-null made."""
    m, a = _c(made), _c(attempted)
    return F.when((a > 0) & m.isNotNull(), m.cast(RATIO_TYPE) / a.cast("decimal(20,0)"))


def round_decimal_half_up(value: ColumnOrName, places: int = 2) -> Column:
    """Half-up rounding of a decimal mean of exact ratios, as a double."""
    v = _c(value)
    return F.round(v + F.lit(_TIE_NUDGE).cast(RATIO_TYPE), places).cast("double")


def elapsed_label(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minutes between two timestamps, rounded half to even to one decimal,
    written like ``12.0 minutes``."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    minutes = F.bround(micros.cast("double") / F.lit(60_000_000.0), 1)
    return F.concat(minutes.cast("string"), F.lit(" minutes"))


def run_stamp(ts: ColumnOrName) -> Column:
    """Run identifier of a start time: local time as ``yyyyMMdd_HHmmss``."""
    return F.date_format(_c(ts), "yyyyMMdd_HHmmss")


def compact_date(raw_date: ColumnOrName) -> Column:
    """``03/10/2025`` as ``20251003`` (the parts reversed and joined)."""
    parts = F.split(_c(raw_date), "/", -1)
    return F.when(F.size(parts) >= 3,
                  F.concat(F.get(parts, 2), F.get(parts, 1), F.get(parts, 0)))
