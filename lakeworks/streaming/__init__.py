"""Message topics, streaming sinks and streaming query supervision."""
