"""I/O for the JSON feed, TSV files and partitioned tables."""
