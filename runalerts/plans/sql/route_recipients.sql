-- DuckDB statement of what route_recipients returns over the tables of one data folder.
SELECT l.query_id, l.team, l.load_time, r.emails FROM failure_ledger l LEFT JOIN notification_routes r ON r.team = l.team
