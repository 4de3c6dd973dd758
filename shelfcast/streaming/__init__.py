"""Structured Streaming jobs.

Each job processes all available input, updates an output table and returns that table. A rerun
with the same output resumes from the checkpoint. Late data is always accepted, so no watermarks
are used.
"""
