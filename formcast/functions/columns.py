"""Column expressions shared by the jobs.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python UDF. Bad input (unparsable
text, a zero divisor) gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formcast.sources.tables import PROPS

# Date text of the stats feed and the history export: month abbreviation,
# day, four-digit year ("OCT 24, 1995"), in any letter case.
GAME_DATE_FORMAT = "MMM d, yyyy"

# Market keys of the odds feed and the prop codes they stand for.
MARKET_CODES = {
    "player_points": "pts",
    "player_rebounds": "reb",
    "player_assists": "ast",
    "player_steals": "stl",
    "player_blocks": "blk",
    "player_turnovers": "tov",
}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_game_date(c: str | Column) -> Column:
    """Parse ``APR 14, 2024`` / ``Apr 4, 2024``; anything else gives NULL."""
    return F.try_to_date(col(c), GAME_DATE_FORMAT)


def season_year(date: str | Column, start_month: int = 10) -> Column:
    """Season a date belongs to: the next calendar year from ``start_month`` on."""
    # Names the date once, as parsing it may be part of the expression.
    return F.year(F.add_months(col(date), 13 - start_month))


def away_flag(matchup: str | Column) -> Column:
    """1 when the matchup text marks an away game with '@', else 0 (also NULL)."""
    return F.when(col(matchup).contains("@"), 1).otherwise(0).cast("int")


def matchup_team(matchup: str | Column) -> Column:
    """The team code: the first three characters of the matchup text."""
    return F.substring(col(matchup), 1, 3)


def matchup_opponent(matchup: str | Column) -> Column:
    """The opponent code: the last three characters of the matchup text."""
    return F.substring(col(matchup), -3, 3)


def next_opponent(team: str | Column, home: str | Column, away: str | Column) -> Column:
    """Opponent of ``team`` in a fixture: the away side when ``team`` hosts,
    else the home side."""
    return F.when(col(team) == col(home), col(away)).otherwise(col(home))


def next_away_flag(team: str | Column, home: str | Column) -> Column:
    """0 when ``team`` hosts the fixture, 1 otherwise."""
    return F.when(col(team) == col(home), 0).otherwise(1).cast("int")


def day_after_flag(later: str | Column, earlier: str | Column) -> Column:
    """1 when ``later`` is exactly one day after ``earlier``, else 0."""
    return F.when(F.datediff(col(later), col(earlier)) == 1, 1).otherwise(0).cast("int")


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half up at ``scale`` decimals, exact for decimal text values.

    Going through a wide decimal first makes 1.005 round to 1.01, as a human
    reading the printed number expects, instead of depending on the binary
    value of the double.
    """
    return F.round(col(c).cast("decimal(38,12)"), scale).cast("double")


def to_number(c: str | Column) -> Column:
    """Feed text as a double; text that is no plain decimal number gives NULL.
    A cast alone would also take ``NaN``, ``Infinity`` and ``9d``."""
    text = col(c).cast("string")
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def to_whole(c: str | Column) -> Column:
    """Feed text as a whole number; NULL when it is not one."""
    return col(c).try_cast("bigint")


def market_code(key: str | Column) -> Column:
    """Prop code of an odds market key; ``unknown`` for any other market."""
    pairs = [F.lit(x) for kv in MARKET_CODES.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col(key)), F.lit("unknown"))


def event_date(iso: str | Column) -> Column:
    """Date of an ISO instant text: its first ten characters, no zone shift."""
    return F.try_to_date(F.substring(col(iso), 1, 10), "yyyy-MM-dd")


def odds_distance(odds: str | Column) -> Column:
    """Distance of decimal odds from 1 (the lowest payout is closest)."""
    return F.abs(col(odds) - F.lit(1.0))


def sportsbook_label(key: str | Column) -> Column:
    """Book key made readable: each space-separated word capitalised."""
    return F.initcap(col(key))


def date_key(date: str | Column) -> Column:
    """A date as the whole number yyyyMMdd."""
    return F.date_format(col(date), "yyyyMMdd").cast("int")


def ordinal(n: str | Column) -> Column:
    """Whole number with its English ordinal suffix: 1st, 2nd, 3rd, 11th, 21st."""
    v = col(n)
    suffix = (F.when((v % 100 >= 10) & (v % 100 <= 13), "th")
              .when(v % 10 == 1, "st").when(v % 10 == 2, "nd")
              .when(v % 10 == 3, "rd").otherwise("th"))
    return F.when(v.isNull(), F.lit(None)).otherwise(F.concat(v.cast("string"), suffix))


def rank_from_label(label: str | Column) -> Column:
    """The whole number of an ordinal label such as ``21st``; NULL otherwise."""
    return F.regexp_extract(col(label), r"^(\d+)(st|nd|rd|th)$", 1).try_cast("int")


def rank_complement(label: str | Column, teams: int = 30) -> Column:
    """League size minus the rank of an ordinal label (``1st`` -> 29)."""
    return (F.lit(teams) - rank_from_label(label)).cast("int")


def matchup_label(away: str | Column, opponent: str | Column) -> Column:
    """``@BOS`` for an away game, ``BOS`` at home."""
    return F.when(col(away) == 1, F.concat(F.lit("@"), col(opponent))).otherwise(col(opponent))


def verdict(prediction: str | Column, line: str | Column) -> Column:
    """Over, Under or Push of a prediction against a line; NULL if either is."""
    p, l = col(prediction), col(line)
    return F.when(p.isNull() | l.isNull(), F.lit(None)).when(p > l, "Over").when(
        p < l, "Under").otherwise("Push")


def trend_class(hit_rate: str | Column, has_line: str | Column,
                value: str | Column, season_value: str | Column) -> Column:
    """above / below / neutral: with a line the hit rate against 50, without
    one the split's value against the season's."""
    hr, v, s = col(hit_rate), col(value), col(season_value)
    with_line = F.when(hr > 50, "above").when(hr < 50, "below").otherwise("neutral")
    without = F.when(v > s, "above").when(v < s, "below").otherwise("neutral")
    return F.when(col(has_line), with_line).otherwise(without)


def nonblank(c: str | Column) -> Column:
    """True for text that is neither NULL, empty nor only spaces."""
    return col(c).isNotNull() & (F.trim(col(c)) != "")


def prop_stack(stats: list[str] | None = None, value_name: str = "value") -> Column:
    """``stack`` expression turning the prop columns into (prop_type, value) rows."""
    stats = stats or PROPS
    body = ", ".join(f"'{s}', CAST(`{s}` AS DOUBLE)" for s in stats)
    return F.expr(f"stack({len(stats)}, {body}) AS (prop_type, {value_name})")
