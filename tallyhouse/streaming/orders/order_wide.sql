-- Each header row with the line rows within two seconds of it, enriched from six dimensions.
SELECT * FROM wide_orders
