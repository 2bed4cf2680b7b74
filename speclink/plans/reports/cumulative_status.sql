-- uses: reportable_specimens
SELECT coalesce(status, 'unrun') AS status, count(*) AS n FROM reportable_specimens GROUP BY 1
