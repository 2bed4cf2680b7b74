-- uses: merged_master
SELECT
    if(merge_confidence IS NOT NULL, TIMESTAMP '2020-09-11 17:00:00', NULL) AS merge_timestamp,
    merge_confidence,
    upper(record_label) AS record_id,
    covid19_timestamp, lims_id, status, status_comment,
    date_collected, mrn, birth_date, last_name, first_name, submitter_name,
    lab.date_received, lab.specimen_source, lab.test_result_cov, lab.test_result_flu_a, lab.test_result_flu_b,
    request.* EXCLUDE (
        record_id, covid19_timestamp, last_name, first_name, mrn, date_birth, gender, street_address, city, county,
        state, zip, date_collected, orderer, submitter, submitter_phone, dead, rapidtest, epirequest, status_comment
    )
FROM merged_master
