-- uses: report_week
WITH week AS (
    SELECT lims_id, date_received, coalesce(test_result_cov, 'UNRUN') AS test_result_cov FROM report_week
), grid AS (
    SELECT unnest(generate_series(first_day, DATE '2020-09-11', INTERVAL 1 DAY))::DATE AS date_received, test_result_cov
    FROM (SELECT test_result_cov, min(date_received) AS first_day FROM week GROUP BY ALL)
)
SELECT date_received, test_result_cov, count(lims_id) AS n
FROM grid LEFT JOIN week USING (date_received, test_result_cov)
GROUP BY ALL
