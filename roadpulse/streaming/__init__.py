"""Structured Streaming: stored outputs, the consumer job, replay and publishing."""

from roadpulse.streaming.job import JobLayout, await_outputs, job_summary, run_traffic_stream_job, start_outputs
from roadpulse.streaming.outputs import (
    CATCH_UP,
    start_link_stats,
    start_raw_ingest,
    start_stats_console,
    start_window_stats,
    start_window_stats_watermarked,
    watermarked_window_stats,
)
from roadpulse.streaming.publish import replay_publish
from roadpulse.streaming.replay import snapshot_replay, stage_log

__all__ = [
    "CATCH_UP",
    "JobLayout",
    "await_outputs",
    "job_summary",
    "replay_publish",
    "run_traffic_stream_job",
    "snapshot_replay",
    "stage_log",
    "start_link_stats",
    "start_outputs",
    "start_raw_ingest",
    "start_stats_console",
    "start_window_stats",
    "start_window_stats_watermarked",
    "watermarked_window_stats",
]
