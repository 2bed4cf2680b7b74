-- uses: wide_specimens
SELECT *
FROM (
    SELECT
        lims_id, date_received, date_collected, birth_date, date_approved, turnaround_time,
        nullif(COLUMNS([
            'status', 'test_result_cov', 'test_result_flu_a', 'test_result_flu_b', 'mrn', 'last_name', 'first_name',
            'specimen_source', 'county', 'city', 'submitter_name', 'lims_submitter_id', 'test_name',
            'run_2', 'run_3', 'run_4', 'run_5', 'run_6'
        ]), '')
    FROM wide_specimens
)
WHERE (
    date_received IS NULL
    OR birth_date IS NULL
        AND (last_name IS NULL OR last_name = 'wastewater') AND (first_name IS NULL OR first_name = 'wastewater')
    OR last_name IN ('pt', 'verification') AND (birth_date IS NULL OR birth_date = DATE '2001-01-01')
) IS NOT TRUE
