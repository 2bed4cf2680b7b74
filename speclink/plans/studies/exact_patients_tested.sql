-- The true numbers that the estimates of patients tested aim at.
-- uses: reportable_specimens
SELECT
    ['county_month', 'county', 'month', 'all'][grouping(county, month_start) + 1] AS grain,
    county,
    month_start,
    count(*) AS specimens,
    count(DISTINCT (birth_date, last_name, first_name)) AS patients
FROM (SELECT *, date_trunc('month', date_received)::DATE AS month_start FROM reportable_specimens)
GROUP BY CUBE (county, month_start)
HAVING count(*) > 0
