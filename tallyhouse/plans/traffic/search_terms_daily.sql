-- Searches and searching devices per day and term.
SELECT dt, term, count(DISTINCT seq) AS n_searches, count(DISTINCT mid) AS n_devices
FROM (SELECT *, unnest(string_split_regex(lower(keyword), '[ \t\r\n]')) AS term
      FROM page_rows WHERE page_id = 'search' AND ts IS NOT NULL)
WHERE term <> '' GROUP BY ALL
