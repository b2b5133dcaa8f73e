"""Jobs that process downloaded filing files and the filings table."""
