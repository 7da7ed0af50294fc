"""Batch jobs that load, publish and incrementally refresh tables in a store."""
