"""Incremental jobs built on Structured Streaming.

Each run processes the files that arrived since the last run with the same ``output_dir``, updates
its output tables and returns them. Rerun an interrupted job to resume from its checkpoint.
"""
