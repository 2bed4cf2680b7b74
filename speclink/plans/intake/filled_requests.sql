-- The registry rows that aren't empty.
-- uses: tidy_requests
SELECT * FROM tidy_requests
EXCEPT ALL
SELECT * FROM tidy_requests WHERE COLUMNS(*) IS NULL
