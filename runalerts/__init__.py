"""runalerts: notifications from scheduled-task run logs, built on Spark DataFrames.

The package turns a log of task runs into two kinds of notices:

* failure alerts: today's failed runs of mapped tasks that were not yet reported,
  routed to the owning team, written as JSON messages and recorded in a ledger;
* completion notices: on working days 1 and 2 of a month, one message per task
  graph whose successful runs of the day reach the expected count.

Sub-packages
------------
``functions``  column expressions (text cleaning, zone-aware dates, ids, JSON)
``sources``    readers for the history, mapping, calendar, ledgers and outboxes
``sinks``      writers for outboxes, ledgers and derived tables
``operators``  DataFrame -> DataFrame building blocks of the jobs and reports
``plans``      the named queries and jobs over a folder of tables
``streaming``  Structured Streaming versions of the jobs
"""

from runalerts.settings import DEFAULT_SETTINGS, Settings

__all__ = ["DEFAULT_SETTINGS", "Settings"]
