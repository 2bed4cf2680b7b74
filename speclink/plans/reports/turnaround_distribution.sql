-- Rounds half to even in whole numbers.
-- uses: reportable_specimens
WITH counts AS (
    SELECT turnaround_time, count(*) AS n, sum(count(*)) OVER () AS total
    FROM reportable_specimens
    WHERE turnaround_time IS NOT NULL
    GROUP BY turnaround_time
), divided AS (
    SELECT *, 1000 * n // total AS tenths, 2 * (1000 * n % total) AS twice_rest FROM counts
)
SELECT turnaround_time, n, (tenths + (twice_rest > total OR twice_rest = total AND tenths % 2 = 1)::INT) / 10 AS percent
FROM divided
