-- uses: master_export
SELECT *
FROM (
    SELECT * REPLACE (left(covid19_timestamp, 10) AS covid19_timestamp) FROM master_export
    WHERE merge_confidence = 'LWP' AND try_cast(left(covid19_timestamp, 10) AS DATE) >= DATE '2020-09-10'
    UNION
    SELECT * REPLACE (replace(lims_id, 'X', '') AS lims_id) FROM master_export
    WHERE merge_confidence <> 'LWP' AND date_received = '2020-09-11'
)
WHERE NOT (last_name = 'WASTEWATER' AND first_name = 'WASTEWATER')
    AND NOT (last_name IN ('PT', 'VERIFICATION') AND birth_date = '2001-01-01')
