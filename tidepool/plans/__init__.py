"""Whole jobs and named analyses; each analysis takes ``(spark, folder)`` and returns a DataFrame."""
