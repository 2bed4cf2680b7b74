-- uses: clean_requests, linked_pairs
SELECT
    record_id, covid19_timestamp, date_collected, mrn, date_birth, last_name, first_name, orderer, submitter,
    submitter_phone
FROM clean_requests ANTI JOIN linked_pairs USING (record_id)
WHERE status_comment IS NULL
