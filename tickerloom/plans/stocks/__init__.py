"""Jobs that process fundamentals payloads and the stocks table."""
