"""Column expressions shared by the loads, builds and reports. All run inside the JVM."""

from starmart.functions.text import byte_length, cut_to_bytes
from starmart.functions.timeparts import (
    calendar_parts,
    epoch_ms_to_seconds,
    event_date,
    hour_window,
    start_time,
)

__all__ = [
    "byte_length",
    "cut_to_bytes",
    "calendar_parts",
    "epoch_ms_to_seconds",
    "event_date",
    "hour_window",
    "start_time",
]
