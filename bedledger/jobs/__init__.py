"""Runnable jobs: functions that take (spark, source) and return a DataFrame.

``source`` is a directory of Parquet tables, a ``CatalogSource`` or a ``WarehouseSource``. Jobs that
write output also take a ``target`` directory and return the data read back from it. Without a
target they write to a new scratch directory, which is useful for trial runs.

The ``sql`` directory contains equivalent plain SQL definitions for most jobs.
"""
