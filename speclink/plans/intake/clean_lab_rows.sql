-- uses: filled_lab_rows, identity_cleaning
WITH lowered AS (
    SELECT
        row_no, lims_id, date_collected, date_received, date_approved, birth_date,
        lower(COLUMNS(* EXCLUDE (
            row_no, lims_id, date_collected, date_received, date_approved, birth_date, outbreak_code, bad_dates
        )))
    FROM filled_lab_rows
), spellings AS (
    SELECT * FROM identity_cleaning WHERE source = 'lab'
), standardised AS (
    SELECT * REPLACE (
        regexp_replace(analyte_name, '2019-ncov rrt-pcr', 'sars-cov-2') AS analyte_name,
        replace(test_result, '*', '') AS test_result,
        (SELECT clean_value FROM spellings WHERE field = 'last_name' AND read_value = last_name) AS last_name,
        (SELECT clean_value FROM spellings WHERE field = 'first_name' AND read_value = first_name) AS first_name,
        (SELECT clean_value FROM spellings WHERE field = 'mrn' AND read_value = mrn) AS mrn
    )
    FROM lowered
), judged AS (
    SELECT
        *,
        first_name IS NULL AND birth_date IS NULL AND (last_name IS NULL OR last_name = 'wastewater')
            AND test_name IS NOT NULL AND submitter_name IS NOT NULL AS is_wastewater
    FROM standardised
)
SELECT
    * EXCLUDE (is_wastewater) REPLACE (
        if(test_result IN ('positive', 'presumptive positive 2019-ncov'), 'positive 2019-ncov', test_result)
            AS test_result,
        if(is_wastewater, 'wastewater', last_name) AS last_name,
        if(is_wastewater, 'wastewater', first_name) AS first_name,
        if(county = 'out of state', county, county || ' county') AS county
    ),
    (date_approved - date_received)::INT AS turnaround_time
FROM judged
