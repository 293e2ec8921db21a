"""Structured Streaming versions of the event load and of reports kept current as log files arrive."""
