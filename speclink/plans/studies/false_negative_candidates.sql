-- uses: reportable_specimens
SELECT
    negative.lims_id,
    negative.date_collected,
    positive.lims_id AS positive_lims_id,
    (positive.date_collected - negative.date_collected)::INT AS days_to_positive
FROM reportable_specimens AS negative JOIN reportable_specimens AS positive USING (birth_date, last_name, first_name)
WHERE negative.test_result_cov = 'sars-cov2 negative' AND positive.test_result_cov = 'sars-cov2 positive'
    AND positive.date_collected - negative.date_collected BETWEEN 0 AND 14
QUALIFY row_number() OVER (PARTITION BY negative.lims_id ORDER BY positive.date_collected, positive.lims_id) = 1
