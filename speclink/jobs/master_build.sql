-- uses: merged_master, patient_ids
SELECT coalesce(upper(COLUMNS(*)::TEXT), '')
FROM (
    SELECT
        if(merge_confidence IS NOT NULL, '2020-09-11 17:00:00', NULL) AS merge_timestamp,
        merge_confidence,
        record_label AS record_id,
        specimen_label AS lims_id,
        display_status AS status,
        lab.date_received, lab.test_result_cov, lab.test_result_flu_a, lab.test_result_flu_b,
        coalesce(covid19_timestamp, '[not completed]') AS covid19_timestamp,
        date_collected, mrn, merged.birth_date, merged.first_name, merged.last_name, county, state,
        request.zip, request.orderer, submitter_name, request.submitter_phone,
        covid_id
    FROM merged_master AS merged
    JOIN patient_ids AS patient
        ON patient.birth_date IS NOT DISTINCT FROM lab.birth_date
        AND patient.last_name IS NOT DISTINCT FROM lab.last_name
        AND patient.first_name IS NOT DISTINCT FROM lab.first_name
)
