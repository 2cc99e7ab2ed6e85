"""Named queries and jobs.

Every public function here takes ``(spark, tables_dir)``: the folder holding the
history, mapping, calendar, ledgers, routes, polls and outbox tables as Parquet, plus
optional ``settings``. They return lazy DataFrames; jobs that write take explicit
output paths (``plans.jobs``).
"""
