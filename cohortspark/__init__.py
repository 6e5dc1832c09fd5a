"""Spark-native analytics for linked longitudinal family records.

The package audits six related source tables, assigns dated parental events to
exposure windows around each birth, assembles one row per child, summarises
repeated school assessments, estimates effects with family-clustered errors,
evaluates classifiers on held-out families and scans tables and text for
personal data. Every operator takes and returns lazy Spark DataFrames.
"""

__version__ = "0.1.0"
