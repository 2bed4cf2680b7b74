-- uses: filled_requests, cancelled_records, identity_cleaning
WITH forms AS (
    SELECT
        form.* EXCLUDE (survey_identifier),
        lower(coalesce(form.record_id, listed.record_id))
            .regexp_replace('^wy', '500000').regexp_replace('^wmci', '100000') AS digits,
        if(last_name IS NULL AND first_name IS NULL AND date_birth IS NULL, 'entry error', status_comment)
            AS status_comment
    FROM filled_requests AS form
    FULL JOIN cancelled_records AS listed ON form.record_id IS NOT DISTINCT FROM listed.record_id
), spellings AS (
    SELECT * FROM identity_cleaning WHERE source = 'request'
)
SELECT * EXCLUDE (digits) REPLACE (
    if(regexp_full_match(digits, '[0-9]+'), try_cast(digits AS BIGINT), NULL) AS record_id,
    if(
        regexp_full_match(covid19_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND covid19_timestamp NOT LIKE '0000%',
        try_strptime(covid19_timestamp, '%Y-%m-%d %H:%M:%S'),
        NULL
    ) AS covid19_timestamp,
    (SELECT clean_value FROM spellings WHERE field = 'last_name' AND read_value = lower(last_name)) AS last_name,
    (SELECT clean_value FROM spellings WHERE field = 'first_name' AND read_value = lower(first_name)) AS first_name,
    (SELECT clean_value FROM spellings WHERE field = 'mrn' AND read_value = lower(mrn)) AS mrn,
    lower(street_address) AS street_address,
    lower(city) AS city,
    lower(zip) AS zip,
    lower(orderer) AS orderer,
    lower(submitter) AS submitter,
    lower(submitter_phone) AS submitter_phone,
    lower(other_sx) AS other_sx,
    lower(illness_etiology) AS illness_etiology,
    lower(travel_hx) AS travel_hx,
    lower(preexist) AS preexist
)
FROM forms
