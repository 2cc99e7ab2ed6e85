-- DuckDB statement of what format_sent_at returns over the tables of one data folder.
SELECT poll_time, strftime(timezone('America/Los_Angeles', poll_time), '%Y-%m-%d %H:%M:%S.%g') || ' Los Angeles, USA' AS failure_sent_at, strftime(timezone('America/Los_Angeles', poll_time), '%Y-%m-%d %H:%M:%S.%g') AS success_sent_at FROM poll_times
