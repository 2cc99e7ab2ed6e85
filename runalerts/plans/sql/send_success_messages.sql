-- DuckDB statement of what send_success_messages returns over the tables of one data folder.
SELECT r.emails, 'SuccessMessage' AS successMessage, l.day || ' Updated4' AS messageType,
       'Month-start data load completed' AS taskName, strftime(timezone('America/Los_Angeles', l.load_time), '%Y-%m-%d %H:%M:%S.%g') AS timestamp
FROM success_ledger l LEFT JOIN notification_routes r ON r.team = 'Completion-Notice'
