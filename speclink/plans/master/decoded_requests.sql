-- uses: clean_requests
SELECT
    record_id,
    counties.label AS county,
    states.label AS state,
    genders.label AS gender,
    (request.county IS NOT NULL AND counties.code IS NULL)::INT
        + (request.state IS NOT NULL AND states.code IS NULL)::INT
        + (request.gender IS NOT NULL AND genders.code IS NULL)::INT AS unknown_codes
FROM clean_requests AS request
LEFT JOIN code_labels AS counties ON counties.code_list = 'county' AND counties.code = request.county
LEFT JOIN code_labels AS states ON states.code_list = 'state' AND states.code = request.state
LEFT JOIN code_labels AS genders ON genders.code_list = 'gender' AND genders.code = request.gender
