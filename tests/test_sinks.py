"""Exactly-once append and keyed-upsert tables, the merge, and the status log."""

from pyspark.sql import functions as F

from roadpulse import operators as ops
from roadpulse.operators.merge import merge_updates
from roadpulse.schemas import RAW_SCHEMA, STEP_KEYS, STEP_STATS_COLUMNS, STEP_STATS_SCHEMA
from roadpulse.sinks import compact, read_appended, read_status, read_upserted, record_status, with_storage_id, write_batch
from roadpulse.sinks.files import create_file
from roadpulse.sources import stored_table_scan
from tests.helpers import rows_of, same_rows

# Rows in these tests are made up for the test.
STATS_DDL = "time double, link string, vcount bigint, vspeed double, vmax double, vmin double"


def test_append_is_once_per_batch_id(spark, work):
    rows = spark.createDataFrame([(1.0, "A", 1, 2.0, 2.0, 2.0), (1.0, "A", 1, 2.0, 2.0, 2.0)], STATS_DDL)
    write_batch(rows, work, 0)
    write_batch(rows, work, 0)
    write_batch(rows.limit(1), work, 1)
    assert read_appended(spark, work, STEP_STATS_SCHEMA).count() == 3


def test_upsert_replaces_whole_rows_and_keys_match_themselves(spark, work):
    nan = float("nan")
    first = spark.createDataFrame(
        [(0.0, "A", 1, 10.0, 10.0, 10.0), (None, None, 2, None, None, None), (nan, "B", 1, 3.0, 3.0, 3.0)], STATS_DDL
    )
    second = spark.createDataFrame(
        [(0.0, "A", 2, 25.0, 40.0, 10.0), (None, None, 3, None, None, None), (nan, "B", 2, 4.0, 5.0, 3.0)], STATS_DDL
    )
    write_batch(first, work, 0)
    write_batch(second, work, 1)
    write_batch(second, work, 1)
    got = rows_of(read_upserted(spark, work, STEP_STATS_SCHEMA, STEP_KEYS))
    assert same_rows(got, [(0.0, "A", 2, 25.0, 40.0, 10.0), (None, None, 3, None, None, None), ("NaN", "B", 2, 4.0, 5.0, 3.0)])


def test_never_written_table_is_empty_and_counts_zero(spark, work):
    raw = stored_table_scan(spark, f"{work}/missing", RAW_SCHEMA)
    assert raw.columns == list(RAW_SCHEMA.names)
    assert rows_of(ops.raw_count(raw)) == [(0,)]
    assert ops.peek_one(raw).count() == 0 and ops.newest_record(raw).count() == 0


def test_merge_updates_takes_newest_batch_and_keeps_stored_keys(spark):
    stored = spark.createDataFrame([(0.0, "A", 1, 1.0, 1.0, 1.0), (5.0, "A", 1, 2.0, 2.0, 2.0)], STATS_DDL)
    updates = spark.createDataFrame(
        [(0, 0.0, "A", 2, 3.0, 4.0, 2.0), (3, 0.0, "A", 4, 5.0, 9.0, 1.0), (3, 0.0, "A", 4, 5.0, 9.0, 1.0), (1, 9.0, "B", 1, 7.0, 7.0, 7.0)],
        "batch_id bigint, " + STATS_DDL,
    )
    merged = merge_updates(stored, updates, STEP_KEYS, STEP_STATS_COLUMNS)
    expected = [(0.0, "A", 4, 5.0, 9.0, 1.0), (5.0, "A", 1, 2.0, 2.0, 2.0), (9.0, "B", 1, 7.0, 7.0, 7.0)]
    assert same_rows(rows_of(merged), expected)
    twice = merge_updates(merged, updates, STEP_KEYS, STEP_STATS_COLUMNS)
    assert same_rows(rows_of(twice), expected)


def test_storage_ids_are_unique_and_sort_by_write_time(spark):
    rows = spark.range(0, 5000, numPartitions=7).select(F.col("id").cast("string").alias("name"))
    early = with_storage_id(rows, 3, 1_700_000_000).select("doc_id")
    late = with_storage_id(rows, 4, 1_700_000_001).select("doc_id")
    ids = [r[0] for r in early.union(late).collect()]
    assert len(set(ids)) == len(ids) == 10000
    assert all(len(i) == 32 and all(c in "0123456789abcdef" for c in i) for i in ids)
    assert max(ids[:5000]) < min(ids[5000:])


def test_status_keeps_last_outcome(spark, work):
    record_status(spark, work, "stats", 0, True)
    record_status(spark, work, "stats", 1, False, "disk full")
    record_status(spark, work, "stats", 1, True)
    record_status(spark, work, "raw_data", 0, False, "boom")
    got = sorted(rows_of(read_status(spark, work)))
    assert got == [("raw_data", 0, False, "boom"), ("stats", 0, True, None), ("stats", 1, True, None)]


def test_append_raw_batch_is_idempotent(spark, work, data_root):
    from roadpulse.plans.batch import append_raw_batch
    from roadpulse.sources import read_messages

    d = f"{data_root}/sf0.001"
    stored = stored_table_scan(spark, f"{d}/raw_positions.parquet", RAW_SCHEMA)
    records = read_messages(spark, f"{d}/position_messages.parquet")
    once = append_raw_batch(spark, stored, records, f"{work}/t", 0, f"{work}/s")
    n = once.count()
    again = append_raw_batch(spark, stored, records, f"{work}/t", 0, f"{work}/s")
    assert n == again.count() == stored.count() + records.count()
    assert again.select("doc_id").distinct().count() == n
    assert rows_of(read_status(spark, f"{work}/s")) == [("raw_data", 0, True, None)]


def test_newest_attempt_supersedes_a_larger_stale_one(spark, work):
    stale = spark.createDataFrame([(float(i), "A", 1, 1.0, 1.0, 1.0) for i in range(3)], STATS_DDL)
    retry = spark.createDataFrame([(9.0, "B", 1, 2.0, 2.0, 2.0)], STATS_DDL)
    write_batch(stale, work, 0)
    write_batch(retry, work, 0)
    assert rows_of(read_appended(spark, work, STEP_STATS_SCHEMA)) == [(9.0, "B", 1, 2.0, 2.0, 2.0)]
    assert rows_of(read_upserted(spark, work, STEP_STATS_SCHEMA, STEP_KEYS)) == [(9.0, "B", 1, 2.0, 2.0, 2.0)]


def stats_row(spark, time, count):
    return spark.createDataFrame([(time, "A", count, 1.0, 1.0, 1.0)], STATS_DDL)


def read_counts(spark, work):
    rows = read_upserted(spark, work, STEP_STATS_SCHEMA, STEP_KEYS)
    return {r.time: r.vcount for r in rows.collect()}, len({f.rpartition("/")[0] for f in rows.inputFiles()})


def test_reads_after_compaction_skip_folded_batches_and_later_batches_replace_rows(spark, work):
    for batch in range(4):
        write_batch(stats_row(spark, float(batch // 2), batch), work, batch)
    before, folders = read_counts(spark, work)
    assert before == {0.0: 1, 1.0: 3} and folders == 4
    assert compact(spark, work, STEP_STATS_SCHEMA, STEP_KEYS)
    assert read_counts(spark, work) == (before, 1)
    assert compact(spark, work, STEP_STATS_SCHEMA, STEP_KEYS)
    # A batch that its writer repeats after a restart is part of the base already.
    write_batch(stats_row(spark, 1.0, 3), work, 3)
    assert read_counts(spark, work) == (before, 1)
    write_batch(stats_row(spark, 1.0, 9), work, 4)
    assert read_counts(spark, work) == ({0.0: 1, 1.0: 9}, 2)
    assert compact(spark, work, STEP_STATS_SCHEMA, STEP_KEYS)
    assert read_counts(spark, work) == ({0.0: 1, 1.0: 9}, 1)


def test_appended_rows_stay_once_when_a_folded_batch_is_repeated(spark, work):
    write_batch(stats_row(spark, 0.0, 1), work, 0)
    write_batch(stats_row(spark, 0.0, 1), work, 1)
    assert compact(spark, work, STEP_STATS_SCHEMA)
    write_batch(stats_row(spark, 0.0, 1), work, 1)
    assert read_appended(spark, work, STEP_STATS_SCHEMA).count() == 2


def test_an_unfinished_base_changes_nothing(spark, work):
    write_batch(stats_row(spark, 0.0, 1), work, 0)
    create_file(spark, f"{work}/bases/000000000001", '{"number": 1, "prev')
    assert read_counts(spark, work) == ({0.0: 1}, 1)
    assert compact(spark, work, STEP_STATS_SCHEMA, STEP_KEYS)
    assert read_counts(spark, work) == ({0.0: 1}, 1)


def test_compacted_statistics_take_later_batches(spark, work):
    from roadpulse.plans.batch import compact_stats_table

    stored = stats_row(spark, 0.0, 1).withColumn("doc_id", F.lit("a"))
    updates = stats_row(spark, 1.0, 2).withColumn("batch_id", F.lit(3).cast("bigint"))
    assert compact_stats_table(spark, stored, updates, work).count() == 2
    write_batch(stats_row(spark, 0.0, 5), work, 4)
    assert read_counts(spark, work) == ({0.0: 5, 1.0: 2}, 2)


def test_rebuild_replaces_stored_rows_and_later_batches_replace_it(spark, work):
    from roadpulse.plans.batch import rebuild_stats_from_raw

    def stats(count):
        return spark.createDataFrame([(0.0, "A", count, 1.0, 1.0, 1.0)], STATS_DDL)

    def counts():
        return [r.vcount for r in read_upserted(spark, work, STEP_STATS_SCHEMA, STEP_KEYS).collect()]

    write_batch(stats(98), work, 0)
    write_batch(stats(99), work, 5)
    raw = spark.createDataFrame([(0.0, "A", 3.0)], "t double, link string, v double")
    assert [r.vcount for r in rebuild_stats_from_raw(spark, raw, work).collect()] == [1]
    write_batch(stats(2), work, 6)
    write_batch(stats(2), work, 6)
    assert counts() == [2]


def test_a_long_error_comes_back_whole(spark, work):
    record_status(spark, work, "stats", 0, False, "x" * 10_000)
    assert read_status(spark, work).first()["error"] == "x" * 10_000


def test_an_empty_attempt_replaces_an_older_one_and_reads_do_not_shuffle(spark, work):
    rows = spark.createDataFrame([(0.0, "A", 1, 1.0, 1.0, 1.0)], STATS_DDL)
    write_batch(rows, work, 0)
    write_batch(rows.where("false"), work, 0)
    write_batch(rows, work, 1)
    stored = read_appended(spark, work, STEP_STATS_SCHEMA)
    assert stored.count() == 1
    plan = stored._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Join" not in plan
