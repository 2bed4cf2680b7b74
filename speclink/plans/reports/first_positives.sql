-- uses: reportable_master
SELECT
    covid_id, lims_id, record_id, date_collected, date_received, county,
    (date_received BETWEEN DATE '2020-09-04' AND DATE '2020-09-10') IS TRUE AS in_week
FROM reportable_master
WHERE test_result_cov = 'SARS-COV2 POSITIVE'
QUALIFY row_number() OVER (
    PARTITION BY covid_id
    ORDER BY date_collected NULLS LAST, lims_id NULLS LAST, record_id NULLS LAST, date_received NULLS LAST,
        county NULLS LAST
) = 1
