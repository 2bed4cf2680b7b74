-- The portal orders that aren't empty.
-- uses: tidy_orders
SELECT * FROM tidy_orders
EXCEPT ALL
SELECT * FROM tidy_orders WHERE COLUMNS(*) IS NULL
