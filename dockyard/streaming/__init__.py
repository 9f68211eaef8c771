"""Structured Streaming jobs with checkpointed, restartable, exactly-once outputs."""
