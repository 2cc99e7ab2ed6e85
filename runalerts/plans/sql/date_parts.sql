-- DuckDB statement of what date_parts returns over the tables of one data folder.
SELECT CAST(calendar_date AS DATE) AS calendar_date,
       CAST(year(CAST(calendar_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(calendar_date AS DATE)) AS INTEGER) AS month
FROM workday_calendar
