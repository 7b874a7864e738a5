"""Repeat-safe writers for tables, logs and per-batch outputs."""

from sensorium.sinks.files import (append_batch, append_new, read_batches, read_table_or_empty,
                                   write_table)

__all__ = ["append_batch", "append_new", "read_batches", "read_table_or_empty", "write_table"]
