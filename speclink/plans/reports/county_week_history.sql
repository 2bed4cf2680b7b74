-- uses: reportable_master, first_positives
WITH weeks AS (
    SELECT
        DATE '2020-09-11' - 7 * ((DATE '2020-09-10' - date_received) // 7)::INT AS report_date,
        county,
        count(*) AS tests,
        count(*) FILTER (test_result_cov = 'SARS-COV2 POSITIVE') AS positive_tests
    FROM reportable_master
    WHERE date_received < DATE '2020-09-11' AND test_result_cov IN ('SARS-COV2 POSITIVE', 'SARS-COV2 NEGATIVE')
    GROUP BY ALL
)
SELECT
    *,
    positive_tests / tests AS positivity,
    (
        SELECT count(*) FROM first_positives AS patient
        WHERE patient.county IS NOT DISTINCT FROM weeks.county
            AND patient.date_received BETWEEN report_date - 7 AND report_date - 1
    ) AS new_patients
FROM weeks
