"""Structured Streaming jobs whose output is independent of arrival order, batch boundaries and restarts.

A watermark bounds state by dropping late data, but terminals that were offline deliver events days late. These jobs
instead store state in their own day-partitioned tables, and each micro-batch reads only the ranges it affects.
``watermarked`` is a cheaper alternative for feeds with a known bound on lateness.
"""
