"""Audit of stored statistics, cleaning of raw rows, speed forecasts and the latest row of a link."""

from pyspark.sql import functions as F

from roadpulse.operators.audit import clean_raw_rows, stats_audit, undecodable_rows
from roadpulse.operators.forecast import forecast_error, speed_forecast
from roadpulse.operators.reports import latest_link_stats
from roadpulse.plans.batch import clean_raw_table, speed_forecast as stored_forecast
from roadpulse.schemas import RAW_SCHEMA
from roadpulse.sources import positions_scan
from tests.helpers import rows_of, same_rows

NAN = float("nan")
STORED_DDL = "doc_id string, time double, link string, vcount bigint, vspeed double, vmax double, vmin double"


def test_audit_finds_planted_differences_and_no_others(spark):
    # Made-up speeds; each stored row states what became of its key.
    raw = [(0.0, "ok", 1.0), (0.0, "ok", 3.0), (None, None, None), (NAN, "nan", NAN), (5.0, "lost", 2.0), (5.0, "few", 2.0), (5.0, "few", 2.0), (5.0, "null", None)]
    stored = [
        ("1", 0.0, "ok", 9, 9.0, 9.0, 9.0),
        ("2", 0.0, "ok", 2, 2.0 + 1e-12, 3.0, 1.0),
        ("3", None, None, 1, None, None, None),
        ("4", NAN, "nan", 1, NAN, NAN, NAN),
        ("5", 5.0, "few", 1, 2.0, 2.0, 2.0),
        ("6", 5.0, "ghost", 1, None, None, None),
        ("7", 5.0, "null", 1, 0.0, None, None),
    ]
    got = stats_audit(spark.createDataFrame(raw, "t double, link string, v double"), spark.createDataFrame(stored, STORED_DDL))
    assert same_rows(rows_of(got), [
        (5.0, "lost", "missing", 1, 2.0, 2.0, 2.0, None, None, None, None),
        (5.0, "few", "differs", 2, 2.0, 2.0, 2.0, 1, 2.0, 2.0, 2.0),
        (5.0, "ghost", "extra", None, None, None, None, 1, None, None, None),
        (5.0, "null", "differs", 1, None, None, None, 1, 0.0, None, None),
    ])


def test_cleaning_keeps_each_position_once_and_every_undecodable_row(spark, work):
    one = ("7", 5, "a", "b", NAN, "L", 1.0, None, 2.0)
    nothing = (None,) * 9
    raw = spark.createDataFrame(
        [("c", *one), ("b", *one), ("a", *nothing), ("d", *nothing), ("e", *one[:8], 3.0), ("f", "7", *nothing[1:])], RAW_SCHEMA
    )
    cleaned = clean_raw_table(spark, raw, work)
    assert sorted((r.doc_id, r.v, r.copies) for r in cleaned.collect()) == [("b", 2.0, 2), ("e", 3.0, 1), ("f", None, 1)]
    assert sorted(rows_of(spark.read.parquet(f"{work}/quarantine"))) == [("a",), ("d",)]
    assert clean_raw_rows(raw.limit(0)).count() == undecodable_rows(raw.limit(0)).count() == 0


def test_forecasts_beat_repeating_the_last_speed_and_ignore_the_future(spark, data_root, work):
    log = positions_scan(spark, f"{data_root}/sf0.01/positions.parquet")
    whole = stored_forecast(spark, log, work)
    error = spark.read.json(f"{work}/errors").first()
    assert error.forecasts == whole.count() >= 200 and error.mean_error <= error.naive_error
    assert whole.where("predicted_speed IS NULL OR isnan(predicted_speed) OR predicted_speed < 0").isEmpty()
    # Keep only one later row per link in the last window: its forecast may not move.
    edge = 12600.0
    changed = log.where(F.col("t") < edge).union(log.where((F.col("t") >= edge) & (F.col("t") < edge + 300)).withColumn("v", F.lit(99.0)))
    before = {r.link: r.predicted_speed for r in whole.where(F.col("window_start") == edge).collect()}
    after = {r.link: r.predicted_speed for r in speed_forecast(changed).where(F.col("window_start") == edge).collect()}
    assert before and all(abs(after[link] - speed) < 1e-9 for link, speed in before.items())
    assert forecast_error(speed_forecast(log.limit(0))).first().forecasts == 0


def test_the_greatest_storage_id_counts_for_a_key_stored_twice(spark):
    rows = [("b", 5.0, "A", 2, 2.0, 2.0, 2.0), ("c", 5.0, "A", 3, 3.0, 3.0, 3.0), ("a", 5.0, "A", 1, 1.0, 1.0, 1.0), ("z", NAN, "A", 9, 9.0, 9.0, 9.0)]
    for order in (rows, rows[::-1]):
        assert rows_of(latest_link_stats(spark.createDataFrame(order, STORED_DDL))) == [("A", 5.0, 3, 3.0, 3.0, 3.0)]
