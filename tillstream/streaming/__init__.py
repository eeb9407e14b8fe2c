"""Structured Streaming jobs that keep the warehouse tables up to date.

Each job is a class that is constructed with a store and started on a feed. Functions that take
``(spark, data_dir)`` run a job over a directory of input tables and return its stored output.
"""
