"""Table storage on any file system that Spark supports."""
