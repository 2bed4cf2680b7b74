-- uses: linked_pairs, clean_requests, wide_specimens
SELECT DISTINCT *
FROM (
    SELECT
        record_id,
        lims_id,
        unnest(['date_collected', 'mrn', 'birth_date', 'last_name', 'first_name']) AS field,
        unnest([r.date_collected::TEXT, r.mrn, r.date_birth::TEXT, r.last_name, r.first_name]) AS request_value,
        unnest([s.date_collected::TEXT, s.mrn, s.birth_date::TEXT, s.last_name, s.first_name]) AS lab_value,
        merge_confidence
    FROM linked_pairs JOIN clean_requests AS r USING (record_id) JOIN wide_specimens AS s USING (lims_id)
)
WHERE request_value <> lab_value
