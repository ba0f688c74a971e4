"""Structured Streaming: sources, exactly-once sinks, stateful and windowed jobs."""
