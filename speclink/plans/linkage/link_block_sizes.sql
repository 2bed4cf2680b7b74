-- uses: clean_requests, wide_specimens
WITH members AS (
    SELECT record_id, NULL::BIGINT AS lims_id, date_collected, mrn, date_birth AS birth_date, last_name, first_name
    FROM clean_requests
    WHERE record_id IS NOT NULL AND status_comment IS DISTINCT FROM 'entry error'
    UNION
    SELECT NULL, lims_id, date_collected, mrn, birth_date, last_name, first_name FROM wide_specimens
), sizes AS (
    SELECT 'mrn_and_birth' AS blocking_key, count(record_id) AS requests, count(lims_id) AS specimens
    FROM members
    GROUP BY date_collected, mrn, birth_date, left(last_name, 4)
    UNION ALL
    SELECT 'birth_and_names', count(record_id), count(lims_id)
    FROM members
    GROUP BY date_collected, birth_date, list_sort([last_name, first_name])
    UNION ALL
    SELECT 'mrn_and_prefixes', count(record_id), count(lims_id)
    FROM members
    WHERE mrn IS NOT NULL AND last_name IS NOT NULL AND first_name IS NOT NULL
    GROUP BY date_collected, mrn, left(last_name, 4), left(first_name, 4)
)
SELECT blocking_key, requests, specimens, count(*) AS blocks
FROM sizes
WHERE requests > 0 AND specimens > 0
GROUP BY ALL
