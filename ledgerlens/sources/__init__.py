"""Readers and writers: captured pages, staging CSV, exports and table snapshots."""
