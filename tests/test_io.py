"""Sources and sinks: CSV and JSON round trips, an embedded JDBC round trip,
season backfill resume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formcast.sources import io
from formcast.sources.tables import TEAMS, read_table


def test_csv_and_json_round_trip(spark, sf_dir, tmp_path):
    teams = read_table(spark, sf_dir, "teams")
    csv_path, json_path = str(tmp_path / "csv"), str(tmp_path / "json")
    teams.write.option("header", True).csv(csv_path)
    teams.write.json(json_path)
    assert sorted(io.csv_scan(spark, csv_path, TEAMS).collect()) == sorted(teams.collect())
    assert sorted(io.json_scan(spark, json_path, TEAMS).collect()) == sorted(teams.collect())


def test_jdbc_round_trip_embedded(spark, sf_dir):
    # An in-memory embedded database of this process; no server or port.
    url = "jdbc:derby:memory:formcast_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    teams = read_table(spark, sf_dir, "teams").select("team_id", "abbreviation")
    teams.write.jdbc(url, "TEAMS", mode="overwrite", properties=props)
    io.jdbc_truncate_reload(teams, url, "TEAMS", props)
    back = io.jdbc_scan(spark, url, "SELECT * FROM TEAMS", props, partition_column="TEAM_ID",
                        lower=0, upper=2_000_000_000, num_partitions=4)
    assert back.count() == teams.count()


def test_season_backfill_goes_on_after_a_stop(spark, tmp_path):
    df = spark.range(0, 100).select((F.col("id") % 5).alias("season"), F.col("id"))
    target = str(tmp_path / "t")
    # Season 3 can't be written the first time ...
    broken = df.withColumn("id", F.when(F.col("season") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        io.season_backfill(spark, broken, target, "season", per_batch=2)
    # ... and the restart writes only what is missing.
    assert io.season_backfill(spark, df, target, "season", per_batch=2) == [2, 3, 4]
    assert io.season_backfill(spark, df, target, "season", per_batch=2) == []
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == list(range(100))


def test_publish_version_keeps_previous_until_complete(spark, tmp_path):
    root = str(tmp_path / "root")
    assert io.latest_published(spark, root) is None
    v1 = io.publish_version(spark, root, spark.range(3))
    v2 = io.publish_version(spark, root, spark.range(5))
    assert io.latest_published(spark, root) == v2 != v1
    assert spark.read.parquet(v1).count() == 3


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([("y", 2, 3.0)], "s string, id long, extra double")
    out = io.union_batches(a, b, a)
    assert out.columns == ["id", "s", "extra"]
    assert sorted((r.id, r.s, r.extra) for r in out.collect()) == \
        [(1, "x", None), (1, "x", None), (2, "y", 3.0)]


def test_overwrite_and_append(spark, tmp_path):
    target = str(tmp_path / "t")
    io.table_overwrite(spark.range(3), target)
    io.table_append(spark.range(2), target)
    assert io.stored_table(spark, target).count() == 5
    assert io.table_overwrite(spark.range(4), target).count() == 4
    assert io.stored_table(spark, target).count() == 4


def test_failed_overwrite_keeps_the_old_table(spark, tmp_path):
    target = str(tmp_path / "t")
    io.table_overwrite(spark.range(3), target)
    with pytest.raises(Exception, match="stop"):
        io.table_overwrite(spark.range(4).select(F.raise_error(F.lit("stop")).alias("id")), target)
    assert io.stored_table(spark, target).count() == 3


def test_partitions_of_an_empty_table(spark, tmp_path):
    root = str(tmp_path / "t")
    full = spark.range(6).select((F.col("id") % 2).cast("int").alias("season"), "id")
    for rows, seasons in ((full.limit(0), []), (full, [0, 1]), (full.limit(0), []), (full, [])):
        prints = io.partition_prints(rows, "season")
        assert io.write_partitions(rows, root, "season", prints) == seasons
        assert io.stored_prints(spark, root) == {str(v): mark for v, mark in prints.items()}
        assert sorted(r.id for r in io.stored_table(spark, root).collect()) == sorted(r.id for r in rows.collect())
