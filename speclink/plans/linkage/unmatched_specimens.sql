-- uses: wide_specimens, linked_pairs
SELECT
    lims_id, date_received, status, test_result_cov, test_result_flu_a, test_result_flu_b, date_collected, mrn,
    birth_date, last_name, first_name, specimen_source, county, city, submitter_name, lims_submitter_id
FROM wide_specimens ANTI JOIN linked_pairs USING (lims_id)
WHERE (last_name <> 'wastewater' OR first_name <> 'wastewater')
    AND (last_name IN ('pt', 'verification') AND (birth_date IS NULL OR birth_date = DATE '2001-01-01')) IS NOT TRUE
    AND regexp_matches(mrn, 'validation [0-9]') IS NOT TRUE
