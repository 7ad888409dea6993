"""Restartable streaming jobs.

Each module has a ``start_...`` function, which takes locations and returns a running
:class:`~tallyhouse.streaming.job.Job`, and a function taking ``(spark, data_dir)`` that replays
stored tables through that job and returns its output.
"""
