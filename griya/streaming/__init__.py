"""Structured Streaming queries. Each processes all available input, stops, and later resumes from its checkpoint.

No query uses a watermark, so late data is never dropped.
"""
