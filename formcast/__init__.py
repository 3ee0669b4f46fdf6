"""formcast: player-prop forecasting and market-line analytics on Spark.

The package turns landed basketball box scores, team statistics, stats-feed
responses and sportsbook odds feeds into clean tables, rolling and
season-to-date features, per-statistic regression forests, prediction boards
and serving tables. Every step is a DataFrame transformation, so Catalyst plans
it and the cluster runs it; nothing is collected to the driver except model
metadata.

Sub-packages:

* ``sources``   -- declared input schemas, feed decoding, sinks.
* ``functions`` -- column expressions (dates, matchups, rounding, labels).
* ``operators`` -- reusable window, selection and join building blocks.
* ``plans``     -- the jobs: history, teams, players, current logs, markets,
                   insights, features, models, board and serving.
* ``streaming`` -- Structured Streaming upserts for game logs and odds.
"""

__version__ = "0.1.0"
