"""Data sources and sinks: table schemas, file readers and the versioned output store."""
