-- uses: clean_requests, clean_orders, linked_pairs
WITH late_requests AS (
    SELECT
        struct_pack(
            record_id, last_name, first_name, mrn, date_birth, date_collected, submitter, dead, rapidtest,
            healthcare_work, closecontact, caretaker, preexist, epirequest
        ) AS test,
        submitter_phone,
        orderer
    FROM clean_requests ANTI JOIN linked_pairs USING (record_id)
    WHERE status_comment IS NULL AND date_collected <= DATE '2020-09-08'
), late_orders AS (
    SELECT
        struct_pack(
            record_id, last_name, first_name, mrn, date_birth := dob, date_collected, submitter, dead, rapidtest,
            healthcare_work, closecontact, caretaker, preexist, epirequest
        ) AS test
    FROM clean_orders
    WHERE date_approved IS NULL AND date_collected <= DATE '2020-09-08'
)
SELECT
    test.record_id, test.submitter, submitter_phone, test.date_collected, test.mrn, test.date_birth, test.first_name,
    test.last_name, orderer, TIMESTAMP '2020-09-11 17:00:00' AS call_list_timestamp
FROM (SELECT * FROM late_requests FULL JOIN late_orders USING (test))
