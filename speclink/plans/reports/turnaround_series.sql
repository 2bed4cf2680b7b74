-- uses: reportable_specimens
SELECT
    date_received,
    CASE
        WHEN turnaround_time IS NULL THEN 'Unreleased'
        WHEN turnaround_time >= 3 THEN '3+'
        WHEN turnaround_time IN (0, 1, 2) THEN turnaround_time::TEXT
    END AS bucket,
    count(*) AS n
FROM reportable_specimens
GROUP BY ALL
