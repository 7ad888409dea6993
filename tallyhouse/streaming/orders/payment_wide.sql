-- Each payment with the wide rows of the order it follows within thirty minutes.
SELECT * FROM wide_payments
