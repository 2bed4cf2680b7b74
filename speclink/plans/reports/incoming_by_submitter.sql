-- uses: reportable_master
SELECT
    submitter_name,
    count(*) AS n,
    (sum(count(*)) OVER ())::BIGINT AS total,
    (row_number() OVER (ORDER BY count(*) DESC, submitter_name NULLS LAST))::INT AS line
FROM reportable_master
WHERE date_received IS NULL AND (status IS NULL OR status = 'IN TRANSIT')
    AND (date_collected IS NULL OR date_collected BETWEEN DATE '2020-09-08' AND DATE '2020-09-11')
GROUP BY submitter_name
