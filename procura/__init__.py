"""procura: a PySpark engine that turns raw purchase-order uploads into a
cleaned Silver table and a Gold star schema (dimensions, fact, rollups),
with integrity checks and dashboard queries.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can prune columns, push filters
into the Parquet scan and fuse the work into whole-stage generated code.
"""

__version__ = "0.1.0"
