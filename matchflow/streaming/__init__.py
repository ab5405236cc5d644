"""Structured Streaming over landed poll files: ingest, goal alerts, live timelines and live feeds."""
