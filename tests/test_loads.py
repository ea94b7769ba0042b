"""Link capacity, stopped platoons and trip time forecasts on small made-up logs."""

import random

from pyspark.sql import functions as F

from roadpulse.operators.capacity import fundamental_diagram
from roadpulse.operators.stops import stats_with_stops
from roadpulse.operators.trip_forecast import trip_time_forecast
from roadpulse.schemas import POSITION_SCHEMA, RAW_SCHEMA
from tests.helpers import rows_of, same_rows

NAN = float("nan")


def row(name, t, link, v=1.0, dn=5, orig="a", dest="b"):
    return (name, dn, orig, dest, float(t), link, 0.0, 1.0, v)


def test_load_speed_and_outflow(spark):
    log = [row("1", 0, "A", 4.0), row("2", 0, "A", 0.0, 3), row("1", 10, "A", 8.0), row("1", 10, "A", 8.0), row("2", 10, "B", NAN, 3)]
    log += [row("1", 20, "arrived", -1.0), row("1", 15, "A", -1.0), row("2", NAN, "C"), row("0", 0, "queued_at_origin", -1.0)]
    expected = [("A", 8, 1, 2.0, 3.0), ("A", 5, 2, 8.0, 2.5), ("B", 3, 1, None, 0.0)]
    frame = spark.createDataFrame(log, POSITION_SCHEMA)
    for chunk_s in (1.0, 12.0, 1e6):
        assert same_rows(rows_of(fundamental_diagram(frame, chunk_s)), expected)
    assert fundamental_diagram(frame.limit(0)).collect() == []


def test_stopped_platoons_equal_a_plain_loop(spark):
    draw = random.Random(5)
    rows = {}
    for name in "abcdefgh":
        for t in range(40):
            if draw.random() < 0.3:
                rows[name, t] = draw.choice("LMN"), draw.choice([None, NAN, 1.0, 2.5])
    stored = [(f"{i:03}", *row(name, t, link, v)) for i, ((name, t), (link, v)) in enumerate(rows.items())]
    stored += [("", *row(name, t, "old copy", 9.0)) for name, t in list(rows)[::3]]
    stored += [("900", *row(None, 3, "L")), ("901", *row("a", 77, None)), ("902", *row("a", NAN, "L"))]
    steps, seen = sorted({t for _, t in rows}), {}
    for name in "abcdefgh":
        own = sorted(t for n, t in rows if n == name)
        for t in steps:
            before = [s for s in own if s <= t]
            if before and t <= own[-1]:
                link, v = rows[name, before[-1]]
                seen.setdefault((t, link), []).append((before[-1] != t, 0.0 if before[-1] != t else v))
    expected = []
    for (t, link), platoons in seen.items():
        known = [(stopped, v) for stopped, v in platoons if v is not None and v == v]
        moving = [v for stopped, v in known if not stopped]
        mean = sum(v for _, v in known) / len(known) if known else None
        expected.append((float(t), link, len(platoons), sum(s for s, _ in platoons), mean, sum(moving) / len(moving) if moving else None))
    frame = spark.createDataFrame(stored, RAW_SCHEMA)
    for chunk in (1, 7, 720):
        assert same_rows(rows_of(stats_with_stops(frame, chunk)), rows_of(expected))
    assert stats_with_stops(frame.limit(0)).collect() == []


def trip(name, departure, time, **places):
    return [row(name, departure, "A", **places), row(name, departure + time, "arrived", -1.0, **places)]


def test_trip_forecasts_use_only_arrived_trips(spark):
    log = trip("1", 0, 10) + trip("2", 5, 15) + trip("3", 10, 1) + trip("4", 20, 9) + trip("5", 21, 7) + trip("6", 50, 5, dest="c")
    log += [row("7", 30, "A"), row("4", 1, "arrived", -1.0), row("4", 2, "queued_at_origin", -1.0), row("8", NAN, "A")]
    got = {r.name: (r.departure, r.actual_time, r.predicted_time) for r in trip_time_forecast(spark.createDataFrame(log * 2, POSITION_SCHEMA)).collect()}
    assert got == {"4": (20.0, 9.0, 5.5), "5": (21.0, 7.0, 26 / 3)}


def test_later_rows_change_no_forecast_and_the_mean_beats_the_last_trip(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.01/positions.parquet")
    forecast = trip_time_forecast(log).cache()
    cut = forecast.agg(F.percentile_approx("departure", 0.5)).first()[0]
    # A log in which every trip under way at the cut takes 500 seconds longer.
    later = log.withColumn("t", F.when((F.col("t") >= cut) & (F.col("link") == "arrived"), F.col("t") + 500).otherwise(F.col("t")))
    early = F.col("departure") <= cut
    columns = ["name", "departure", "predicted_time"]
    assert same_rows(rows_of(forecast.where(early).select(columns)), rows_of(trip_time_forecast(later).where(early).select(columns)))
    error = F.avg(F.abs(F.col("actual_time") - F.col("predicted_time")))
    assert forecast.agg(error).first()[0] < 0.95 * trip_time_forecast(log, memory=1).agg(error).first()[0]
