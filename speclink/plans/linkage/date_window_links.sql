-- uses: clean_requests, wide_specimens, portal_links, rule_links
SELECT record_id, lims_id, (s.date_collected - r.date_collected)::INT AS day_gap
FROM clean_requests AS r
JOIN wide_specimens AS s
    ON r.mrn IS NOT DISTINCT FROM s.mrn
    AND r.date_birth IS NOT DISTINCT FROM s.birth_date
    AND r.last_name IS NOT DISTINCT FROM s.last_name
    AND r.first_name IS NOT DISTINCT FROM s.first_name
WHERE abs(s.date_collected - r.date_collected) <= 4
    AND record_id IS NOT NULL
    AND status_comment IS DISTINCT FROM 'entry error'
    AND lims_id NOT IN (SELECT lims_id FROM portal_links UNION SELECT lims_id FROM rule_links)
    AND (s.last_name <> 'wastewater' OR s.first_name <> 'wastewater')
    AND regexp_matches(s.mrn, 'validation [0-9]') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY record_id, lims_id ORDER BY abs(day_gap), day_gap) = 1
