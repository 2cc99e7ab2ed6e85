"""Readers for the run history, mapping files, calendar, ledgers, routes and outboxes."""
