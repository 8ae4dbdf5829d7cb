"""Helpers that force small test tables to use the execution plans intended for large tables."""

from contextlib import contextmanager
from unittest import mock

from griya.plans import csv_files
from griya.runtime import MAX_GROUP_ROWS_KEY, SMALL_TABLE_BYTES_KEY


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily apply the given Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def plans_for_large_tables(spark, small_table_bytes: int = 0):
    """Temporarily lower the size thresholds so that almost nothing is broadcast and most groups and files are split."""
    overrides = {SMALL_TABLE_BYTES_KEY: str(small_table_bytes), MAX_GROUP_ROWS_KEY: "6"}
    with session_settings(spark, overrides), mock.patch.object(
        csv_files, "QUICK_FILE_BYTES", 0
    ):
        yield
