"""Predefined queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse, or a directory with one ``<table>.parquet`` per table. It is never modified: queries
that load or repair data run on a working copy in scratch storage and report the outcome, so they serve as
a dry run of the corresponding job in ``starboard.jobs`` or ``starboard.streaming``.

Each module has a companion ``*_sql`` module that defines the expected results in plain SQL for the tests.
"""
