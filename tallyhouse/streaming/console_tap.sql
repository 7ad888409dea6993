-- A tap changes nothing: every page view is written.
SELECT * FROM dwd_page_log
