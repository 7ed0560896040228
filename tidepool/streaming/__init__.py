"""Structured Streaming forms: stateful running sums, windowed appends, checkpointed sinks."""
