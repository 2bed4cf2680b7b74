-- uses: wide_specimens
SELECT
    lims_id,
    CASE
        WHEN last_name = 'wastewater' AND first_name = 'wastewater' THEN 'wastewater'
        WHEN last_name IN ('pt', 'verification') AND (birth_date IS NULL OR birth_date = DATE '2001-01-01')
            THEN 'proficiency'
        WHEN regexp_matches(mrn, 'validation [0-9]') THEN 'validation'
        WHEN last_name IS NULL AND first_name IS NULL AND birth_date IS NULL THEN 'no_identity'
    END AS kind,
    date_received, test_name, test_result_cov, submitter_name
FROM wide_specimens
WHERE kind IS NOT NULL
