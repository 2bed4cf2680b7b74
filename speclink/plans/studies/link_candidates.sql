-- The pairs that the link score rates, with the count of equal fields that it has to beat.
-- uses: clean_orders, reportable_specimens, portal_links
WITH placed AS (
    SELECT * EXCLUDE (lims_id) FROM clean_orders WHERE record_id IS NOT NULL AND lims_id IS NOT NULL
), candidates AS (
    SELECT record_id, lims_id FROM placed JOIN reportable_specimens USING (mrn) WHERE regexp_matches(mrn, '[1-9]')
    UNION
    SELECT record_id, lims_id FROM placed JOIN reportable_specimens USING (last_name) WHERE dob = birth_date
)
SELECT
    record_id,
    lims_id,
    (record_id, lims_id) IN (SELECT (record_id, lims_id) FROM portal_links) AS is_link,
    s.date_received >= DATE '2020-09-01' AS held_out,
    max(list_sum([
        (o.date_collected = s.date_collected)::INT, (o.mrn = s.mrn)::INT, (o.dob = s.birth_date)::INT,
        (o.last_name = s.last_name)::INT, (o.first_name = s.first_name)::INT
    ]))::INT AS fields_equal
FROM candidates JOIN placed AS o USING (record_id) JOIN reportable_specimens AS s USING (lims_id)
GROUP BY record_id, lims_id, s.date_received
