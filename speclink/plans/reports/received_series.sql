-- uses: reportable_specimens
SELECT
    date_received,
    n,
    if(row_number() OVER by_day > 6, avg(n) OVER (by_day ROWS 6 PRECEDING), 0) AS sevendayavg,
    (sum(n) OVER by_day)::BIGINT AS cum_total
FROM (SELECT date_received, count(*) AS n FROM reportable_specimens GROUP BY ALL)
WINDOW by_day AS (ORDER BY date_received)
