-- uses: clean_requests
SELECT
    record_id,
    count(*) AS n_rows,
    count(DISTINCT (date_collected, mrn, date_birth, last_name, first_name)) AS n_versions,
    count(*) FILTER (status_comment = 'entry error') AS n_entry_errors
FROM clean_requests
WHERE record_id IS NOT NULL
GROUP BY record_id
HAVING count(*) >= 2
