-- uses: reportable_specimens, clean_orders
SELECT (row_number() OVER (ORDER BY place, sort_key NULLS LAST))::INT AS line, stage, label, n
FROM (
    SELECT
        1 AS place,
        status AS sort_key,
        'lab' AS stage,
        coalesce(regexp_replace(status, 'released', 'Total Completed Tests'), 'In-house Untested') AS label,
        count(*) AS n
    FROM reportable_specimens
    WHERE test_result_cov IS DISTINCT FROM 'sample not tested'
    GROUP BY status
    UNION ALL
    SELECT 2, date_received::TEXT, 'received', 'Received ' || date_received, count(*)
    FROM reportable_specimens
    WHERE date_received >= DATE '2020-09-10'
    GROUP BY date_received
    UNION ALL
    SELECT
        CASE status WHEN 'in transit' THEN 3 WHEN 'receivedinlab' THEN 4 WHEN 'in process' THEN 5 ELSE 6 END,
        status, 'portal', status, count(*)
    FROM clean_orders
    WHERE status NOT LIKE '%released%'
    GROUP BY status
)
