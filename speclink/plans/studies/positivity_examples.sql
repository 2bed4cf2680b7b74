-- The specimens that the positivity model scores, with their answers.
-- uses: reportable_specimens, linked_pairs, clean_requests
SELECT
    lims_id,
    test_result_cov = 'sars-cov2 positive' AS positive,
    date_received >= DATE '2020-09-01' AS held_out,
    coalesce(bool_or(COLUMNS('^symptoms___|^clinical___|^closecontact$|^travel$|^healthcare_work$')), false)
FROM reportable_specimens JOIN linked_pairs USING (lims_id) JOIN clean_requests USING (record_id)
WHERE test_result_cov IN ('sars-cov2 positive', 'sars-cov2 negative')
GROUP BY lims_id, test_result_cov, date_received
