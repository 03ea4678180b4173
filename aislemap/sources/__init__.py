"""Input table readers and output storage."""
