"""Data sources and sinks: input directories, topics, the operational store and the warehouse."""
