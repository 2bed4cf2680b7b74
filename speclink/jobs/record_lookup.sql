-- uses: master_export
WITH record_numbers AS (
    SELECT
        record_id,
        try_cast(
            lower(trim(record_id, ' ' || chr(9)))
                .regexp_replace('^wy', '500000').regexp_replace('^wmci', '100000').regexp_extract('^[0-9]+$') AS BIGINT
        ) AS number
    FROM (SELECT record_id FROM lookups UNION SELECT record_id FROM master_export)
), numbered AS (
    SELECT *, try_cast(replace(lims_id, 'X', '') AS BIGINT) AS specimen
    FROM master_export JOIN record_numbers USING (record_id)
)
SELECT * EXCLUDE (specimen, number)
FROM numbered
WHERE specimen IN (SELECT lims_id FROM lookups)
    OR EXISTS (SELECT 1 FROM lookups WHERE specimen BETWEEN lims_id_from AND lims_id_to)
    OR number IN (SELECT number FROM lookups JOIN record_numbers USING (record_id))
