"""Data sources and sinks: the feed, the data lake, staging and the warehouse."""
