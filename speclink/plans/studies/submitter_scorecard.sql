-- uses: reportable_specimens, unmatched_specimens
SELECT
    lims_submitter_id,
    count(*) AS specimens,
    count(DISTINCT (birth_date, last_name, first_name)) AS patients,
    count(*) FILTER (test_result_cov = 'sars-cov2 positive') AS positives,
    count(*) FILTER (test_result_cov = 'sample not tested') AS rejected,
    count(*) FILTER (lims_id IN (SELECT lims_id FROM unmatched_specimens)) AS unmatched,
    median((date_received - date_collected)::DOUBLE) FILTER (date_received >= date_collected) AS median_transit_days
FROM reportable_specimens
GROUP BY lims_submitter_id
