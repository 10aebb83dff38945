"""Readers and writers: stored tables, the post topic, the JSONL feed, the post dump."""
