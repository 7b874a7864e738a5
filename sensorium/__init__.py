"""sensorium: Spark-native analytics for IoT event streams.

City-sensor readings, smart-plug measurements and taxi trips arrive as raw CSV
lines or typed tables. The library turns them into DataFrame jobs: framing and
validating messages, converting units, routing, windowed averages, bucket
interpolation, sliding least-squares forecasts, trip statistics, store upserts
and audit-log reports, for stored tables and for Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and keep the work inside whole-stage code generation.
"""

from sensorium.session import build_session, workspace_dir

__all__ = ["build_session", "workspace_dir"]
