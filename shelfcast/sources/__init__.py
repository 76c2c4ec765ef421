"""Input table readers and the storage layer for job outputs."""
