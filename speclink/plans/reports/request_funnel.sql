-- uses: reportable_master
SELECT 'In transit' AS stage, count(*) AS n
FROM reportable_master
WHERE status IS NULL AND lims_id IS NULL
    AND (date_collected IS NULL OR date_collected BETWEEN DATE '2020-09-08' AND DATE '2020-09-11')
HAVING count(*) > 0
UNION ALL
SELECT 'Received/In testing process', count(DISTINCT lims_id)
FROM reportable_master
WHERE status IS NULL AND lims_id IS NOT NULL AND record_id IS NOT NULL
HAVING count(*) > 0
