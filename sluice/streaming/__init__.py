"""Structured Streaming jobs: checkpointed, restartable, with exactly-once sinks."""
