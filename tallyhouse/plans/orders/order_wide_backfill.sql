-- The same rows as the wide order stream.
SELECT * FROM wide_orders
