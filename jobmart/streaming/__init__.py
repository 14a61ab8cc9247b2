"""Structured Streaming jobs that incrementally update an output table and resume after restarts.

Rows can arrive arbitrarily late and must never be dropped, so these jobs do not use watermarks.
"""
