"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output directory and returns the running query.
Each ``stream_*`` job runs that query on an input table, waits until all available data is processed, and returns
the stored result. A job restarted with the same output directory resumes from its checkpoint.
"""
