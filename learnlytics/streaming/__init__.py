"""Structured Streaming jobs over the event log: ingestion, live tailing, the daily activity
mart, online users in sliding windows, and quiz refresh bursts."""
