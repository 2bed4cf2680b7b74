-- uses: reportable_specimens
WITH in_span AS (
    SELECT * FROM reportable_specimens WHERE date_received BETWEEN DATE '2020-03-04' AND DATE '2020-09-11'
), grid AS (
    SELECT unnest(generate_series(DATE '2020-03-04', DATE '2020-09-11', INTERVAL 1 DAY))::DATE AS day, result
    FROM (SELECT DISTINCT test_result_cov AS result FROM in_span)
), counts AS (
    SELECT
        day,
        result,
        result IN (
            'sars-cov2 positive', 'sars-cov2 negative', 'sars-cov2 inconclusive', 'invalid sample', 'sample not tested'
        ) AS is_standard,
        count(lims_id) AS n
    FROM grid LEFT JOIN in_span ON date_received = day AND test_result_cov IS NOT DISTINCT FROM result
    GROUP BY day, result
)
SELECT
    day AS date_received,
    result AS test_result_cov,
    n,
    CASE WHEN is_standard THEN if(day < DATE '2020-03-10', 0, avg(n) OVER (by_day ROWS 6 PRECEDING)) END AS sevendayavg,
    CASE WHEN is_standard THEN (sum(n) OVER by_day)::BIGINT END AS cum_result
FROM counts
WINDOW by_day AS (PARTITION BY result ORDER BY day)
