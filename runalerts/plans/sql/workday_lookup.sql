-- DuckDB statement of what workday_lookup returns over the tables of one data folder.
SELECT CAST(calendar_date AS DATE) AS calendar_date, 'WD' || workday AS day,
       CAST(year(CAST(calendar_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(calendar_date AS DATE)) AS INTEGER) AS month
FROM workday_calendar WHERE workday IN ('1', '2')
