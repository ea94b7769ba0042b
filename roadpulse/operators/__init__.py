"""Relational operators: filters, aggregations, reports, merges and message encoding."""

from roadpulse.operators.aggregates import (
    bucket_link_stats,
    distinct_time_steps,
    link_speed_snapshot,
    link_stats,
    moving_count_per_step,
    step_link_stats,
    windowed_link_stats,
)
from roadpulse.operators.filters import (
    drop_storage_columns,
    link_filter,
    moving_only,
    rename_columns,
    snapshot_at,
    with_time_bucket,
)
from roadpulse.operators.messages import bad_message_report, positions_to_json
from roadpulse.operators.reports import (
    distinct_links,
    first_windows,
    latest_link_stats,
    latest_link_stats_from_positions,
    latest_per_link,
    link_history,
    newest_record,
    overall_speed,
    overall_speed_by_step,
    overall_speed_by_window,
    overall_speed_from_positions,
    peek_one,
    raw_count,
)

__all__ = [
    "bad_message_report",
    "bucket_link_stats",
    "distinct_links",
    "distinct_time_steps",
    "drop_storage_columns",
    "first_windows",
    "latest_link_stats",
    "latest_link_stats_from_positions",
    "latest_per_link",
    "link_filter",
    "link_history",
    "link_speed_snapshot",
    "link_stats",
    "moving_count_per_step",
    "moving_only",
    "newest_record",
    "overall_speed",
    "overall_speed_by_step",
    "overall_speed_by_window",
    "overall_speed_from_positions",
    "peek_one",
    "positions_to_json",
    "raw_count",
    "rename_columns",
    "snapshot_at",
    "step_link_stats",
    "windowed_link_stats",
    "with_time_bucket",
]
