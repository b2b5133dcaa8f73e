"""Jobs that process daily price bars."""
