"""Batch jobs, grouped by domain.

Each module defines reusable DataFrame transformations, followed by its jobs: functions of
``(spark, data_dir)`` that read their inputs, write any persistent output and return the
result. Each domain package lists its jobs in ``__all__``.
"""
