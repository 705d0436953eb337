"""Structured Streaming: runner, sinks, changelogs, progress, stream jobs."""
