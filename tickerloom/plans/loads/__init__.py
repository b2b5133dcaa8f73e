"""Jobs that merge landing data into the tables or preview a merge as a dry run."""
