-- Every dimension cell whose newest value is not null.
SELECT * FROM cells WHERE cell_value IS NOT NULL
