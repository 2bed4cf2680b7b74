-- uses: report_week
WITH week AS (
    SELECT * FROM report_week WHERE date_received >= DATE '2020-09-04'
), counts AS (
    SELECT date_received, 'RECEIVED' AS category, count(*) AS n FROM week GROUP BY ALL
    UNION ALL
    SELECT date_received, coalesce(upper(test_result_cov), 'UNTESTED'), count(*) FROM week GROUP BY ALL
    UNION ALL
    SELECT date_received, 'RERUN', count(DISTINCT run_2) FROM week WHERE run_2 IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT date_received, 'PENDING', count(*) FROM week WHERE turnaround_time > 0 GROUP BY ALL
), grid AS (
    SELECT DATE '2020-09-04' + unnest(range(7))::INT AS date_received, category
    FROM (SELECT DISTINCT category FROM counts)
)
SELECT date_received, category, coalesce(sum(n), 0)::BIGINT AS n
FROM grid LEFT JOIN counts USING (date_received, category)
GROUP BY ALL
