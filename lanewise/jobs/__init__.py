"""Batch jobs that store their results.

A job writes named tables below its ``output_dir`` and returns what it reads back from them.
Without an ``output_dir`` it works in scratch space that lasts as long as the application.
"""
