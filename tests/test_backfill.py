"""Statistics rebuilt from every landed record, against a brute-force Python aggregation of
the brute-force decoder's output (no speed filter; null and NaN groups kept; NaN ranks above
every number)."""

import math
from collections import defaultdict

import pytest

from roadpulse.plans import batch
from roadpulse.sources import read_messages
from tests.helpers import norm, rows_of, same_rows
from tests.test_codec import brute_force_decode


def brute_force(records, bucket: bool):
    groups = defaultdict(list)
    for r in records:
        fields = brute_force_decode(r["value"])
        t, link, v = fields[4], fields[5], fields[8]
        if bucket and t is not None:
            t = None if math.isnan(t) else float(math.trunc(t / 30.0) * 30)
        groups[(norm(t), link)].append(v)
    out = []
    for (t, link), vs in groups.items():
        present = [v for v in vs if v is not None]
        nums = [v for v in present if not math.isnan(v)]
        has_nan = len(nums) < len(present)
        mean = None if not present else (math.nan if has_nan else sum(present) / len(present))
        top = None if not present else (math.nan if has_nan else max(nums))
        low = None if not present else (min(nums) if nums else math.nan)
        out.append((t, link, len(vs), norm(mean), norm(top), norm(low)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_link_stats(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    records = read_messages(spark, f"{d}/position_messages.parquet").select("value").collect()
    assert same_rows(rows_of(batch.backfill_link_stats_job(spark, d)), brute_force(records, bucket=False))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_window_stats(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    records = read_messages(spark, f"{d}/position_messages.parquet").select("value").collect()
    assert same_rows(rows_of(batch.backfill_window_stats_job(spark, d)), brute_force(records, bucket=True))
