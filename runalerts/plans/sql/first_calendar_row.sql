-- DuckDB statement of what first_calendar_row returns over the tables of one data folder.
WITH labels AS (
    SELECT CAST(year(CAST(calendar_date AS DATE)) AS INTEGER) AS year,
           CAST(month(CAST(calendar_date AS DATE)) AS INTEGER) AS month,
           'WD' || workday AS day, min(CAST(calendar_date AS DATE)) AS calendar_date
    FROM workday_calendar WHERE workday IN ('1', '2')
    GROUP BY 1, 2, 3
)
SELECT year, month, day, calendar_date FROM labels
