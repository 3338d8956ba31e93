"""Structured Streaming versions of the daily counters, the per-post
engagement and the segment summary, for logs that arrive as files."""
