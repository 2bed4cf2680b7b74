-- Every registry row, with trimmed text and real nulls.
SELECT
    * EXCLUDE (
        record_id, covid19_timestamp, last_name, first_name, mrn, street_address, city, zip, orderer, submitter,
        submitter_phone, other_sx, illness_etiology, travel_hx, preexist, survey_identifier
    ),
    nullif(nullif(nullif(nullif(nullif(trim(COLUMNS([
        'record_id', 'covid19_timestamp', 'last_name', 'first_name', 'mrn', 'street_address', 'city', 'zip',
        'orderer', 'submitter', 'submitter_phone', 'other_sx', 'illness_etiology', 'travel_hx', 'preexist',
        'survey_identifier'
    ]), ' ' || chr(9)), ''), 'NA'), 'null'), 'empty'), '[not completed]')
FROM test_requests
