-- uses: reportable_master
WITH in_span AS (
    SELECT * FROM reportable_master
    WHERE test_result_cov = 'SARS-COV2 POSITIVE' AND date_received BETWEEN DATE '2020-03-04' AND DATE '2020-09-10'
), grid AS (
    SELECT unnest(generate_series(DATE '2020-03-04', DATE '2020-09-11', INTERVAL 1 DAY))::DATE AS day, place
    FROM (SELECT DISTINCT county AS place FROM in_span)
), counts AS (
    SELECT day AS date_received, place AS county, count(covid_id) AS n
    FROM grid LEFT JOIN in_span ON in_span.date_received = day AND in_span.county IS NOT DISTINCT FROM place
    GROUP BY day, place
)
SELECT *, (sum(n) OVER (PARTITION BY county ORDER BY date_received))::BIGINT AS cum_county FROM counts
