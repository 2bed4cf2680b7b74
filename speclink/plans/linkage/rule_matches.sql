-- Each same-day rule as a join of its own.
-- uses: clean_requests, wide_specimens
WITH r AS (
    SELECT * FROM clean_requests WHERE record_id IS NOT NULL AND status_comment IS DISTINCT FROM 'entry error'
)
SELECT record_id, lims_id, '1' AS rule FROM r JOIN wide_specimens AS s
    ON r.date_collected IS NOT DISTINCT FROM s.date_collected
    AND r.mrn IS NOT DISTINCT FROM s.mrn
    AND r.date_birth IS NOT DISTINCT FROM s.birth_date
    AND r.last_name IS NOT DISTINCT FROM s.last_name
    AND r.first_name IS NOT DISTINCT FROM s.first_name
UNION
SELECT record_id, lims_id, '1.1' AS rule FROM r JOIN wide_specimens AS s
    ON r.date_collected IS NOT DISTINCT FROM s.date_collected
    AND r.mrn IS NOT DISTINCT FROM s.mrn
    AND r.date_birth IS NOT DISTINCT FROM s.birth_date
    AND r.last_name IS NOT DISTINCT FROM s.first_name
    AND r.first_name IS NOT DISTINCT FROM s.last_name
UNION
SELECT record_id, lims_id, '2' AS rule FROM r JOIN wide_specimens AS s
    ON r.date_collected IS NOT DISTINCT FROM s.date_collected
    AND r.mrn IS NOT DISTINCT FROM s.mrn
    AND r.date_birth IS NOT DISTINCT FROM s.birth_date
    AND r.last_name IS NOT DISTINCT FROM s.last_name
UNION
SELECT record_id, lims_id, '3' AS rule FROM r JOIN wide_specimens AS s
    ON r.date_collected IS NOT DISTINCT FROM s.date_collected
    AND r.mrn IS NOT DISTINCT FROM s.mrn
    AND r.date_birth IS NOT DISTINCT FROM s.birth_date
    AND left(r.last_name, 4) = left(s.last_name, 4)
UNION
SELECT record_id, lims_id, '3.1' AS rule FROM r JOIN wide_specimens AS s
    ON r.date_collected IS NOT DISTINCT FROM s.date_collected
    AND r.date_birth IS NOT DISTINCT FROM s.birth_date
    AND r.last_name IS NOT DISTINCT FROM s.first_name
    AND r.first_name IS NOT DISTINCT FROM s.last_name
UNION
SELECT record_id, lims_id, '4' AS rule FROM r JOIN wide_specimens AS s
    ON r.date_collected IS NOT DISTINCT FROM s.date_collected
    AND r.mrn = s.mrn
    AND left(r.last_name, 4) = left(s.last_name, 4)
    AND left(r.first_name, 4) = left(s.first_name, 4)
UNION
SELECT record_id, lims_id, '5' AS rule FROM r JOIN wide_specimens AS s
    ON r.date_collected IS NOT DISTINCT FROM s.date_collected
    AND r.date_birth IS NOT DISTINCT FROM s.birth_date
    AND r.last_name IS NOT DISTINCT FROM s.last_name
    AND r.first_name IS NOT DISTINCT FROM s.first_name
