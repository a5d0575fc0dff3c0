"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job produces the same result as its batch counterpart, regardless of micro-batch boundaries.
No watermark is set, because a crawl can arrive months late and must still be included.
"""
