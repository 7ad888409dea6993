-- Every non-null log line under its day of receipt.
SELECT dt, line FROM log_lines WHERE line IS NOT NULL
