"""Streaming jobs that update results incrementally, with exactly-once semantics across restarts."""
