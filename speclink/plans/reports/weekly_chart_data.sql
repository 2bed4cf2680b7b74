-- uses: received_series, turnaround_series, result_series, county_series
SELECT *
FROM (
    SELECT 'received' AS chart, NULL::TEXT AS series, date_received, n, sevendayavg, cum_total AS running_total
    FROM received_series WHERE date_received <= DATE '2020-09-11'
    UNION ALL SELECT 'turnaround', bucket, date_received, n, NULL, NULL FROM turnaround_series
    UNION ALL SELECT 'results', test_result_cov, date_received, n, sevendayavg, cum_result FROM result_series
    UNION ALL SELECT 'counties', county, date_received, n, NULL, cum_county FROM county_series
)
WHERE date_received >= DATE '2020-09-03'
