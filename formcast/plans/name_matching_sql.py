"""Reference SQL of the proposals for quoted names, for DuckDB."""

from formcast.plans.current_sql import PLAYER_LOOKUP_SQL
from formcast.plans.markets_sql import UNRESOLVED_QUOTES_SQL


def folded_sql(name: str) -> str:
    plain = f"replace(replace(lower(strip_accents({name})), 'đ', 'd'), '.', '')"
    return rf"regexp_replace(trim(regexp_replace({plain}, '\s+', ' ', 'g')), ' (jr|sr|ii|iii|iv)$', '')"


QUOTE_NAME_PROPOSALS_SQL = f"""
WITH unresolved AS ({UNRESOLVED_QUOTES_SQL}),
known AS (
  SELECT 'player' AS kind, player_id AS id, player_name AS name FROM ({PLAYER_LOOKUP_SQL})
  UNION ALL SELECT 'team', team_id, full_name FROM teams
),
near AS (
  SELECT kind, value, id, name, levenshtein({folded_sql('value')}, {folded_sql('name')})::INT AS distance
  FROM unresolved JOIN known USING (kind) WHERE distance <= 2
)
SELECT kind, value, n_quotes, id AS proposed_id, name AS proposed_name, distance,
       CASE WHEN id IS NOT NULL THEN (rank() OVER (PARTITION BY kind, value ORDER BY distance))::INT END AS rank
FROM unresolved LEFT JOIN near USING (kind, value)
"""
