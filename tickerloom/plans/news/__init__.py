"""Jobs that process feeds, article pages and the news table."""
