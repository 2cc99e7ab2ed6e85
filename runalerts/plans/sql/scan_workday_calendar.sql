-- DuckDB statement of what scan_workday_calendar returns over the tables of one data folder.
SELECT CAST(calendar_date AS DATE) AS calendar_date, workday FROM workday_calendar
