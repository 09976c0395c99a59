"""larder: batch and streaming recipe analytics on Apache Spark.

The library reads recipe records (stored tables or a raw JSON Lines feed),
lower-cases and searches ingredient text, converts ISO-8601-like duration text
to minutes, labels each recipe easy, medium or hard, and reports the average
total cooking time per level. Every step is a DataFrame -> DataFrame function
built from Spark's native expressions, so Catalyst sees one plan per job.
"""

from larder.functions.difficulty import Thresholds
from larder.functions.durations import duration_minutes, register_functions, with_minutes

__all__ = ["Thresholds", "duration_minutes", "register_functions", "with_minutes"]
