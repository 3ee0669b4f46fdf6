"""Games with and without a teammate, against SQL."""

from __future__ import annotations

from formcast.plans.absences import run_teammate_absences
from formcast.plans.absences_sql import TEAMMATE_ABSENCES_SQL
from tests.compare import assert_same


def test_absences_equal_sql(spark, duck, sf_dir):
    rows = run_teammate_absences(spark, sf_dir)
    assert_same(rows, duck, TEAMMATE_ABSENCES_SQL)
    seen = {(r.player_id, r.teammate_id, r.team): r.games_with for r in rows.collect()}
    assert all(seen.get((b, a, team), n) == n for (a, b, team), n in seen.items())
