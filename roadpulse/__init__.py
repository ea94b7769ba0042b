"""Road-traffic telemetry analytics on Spark.

Vehicle (platoon) positions come from a trajectory log or a JSON message topic; the library
computes count and speed statistics per road link, per time step and per tumbling bucket,
keeps them current with checkpointed Structured Streaming jobs and exactly-once keyed
upserts, and answers dashboard questions over the stored results.
"""

__version__ = "0.1.0"
