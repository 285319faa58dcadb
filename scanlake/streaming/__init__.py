"""Structured Streaming jobs that incrementally update stored tables.

Unless documented otherwise, a job's result is independent of arrival order and batch boundaries.
Such jobs set no watermark, because it would drop rows depending on the order they are read in.
"""
