"""Structured Streaming: the event log as a growing stream of rows."""
