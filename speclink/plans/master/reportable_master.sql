-- uses: master_build
SELECT * REPLACE (
    date_received::DATE AS date_received, date_collected::DATE AS date_collected, birth_date::DATE AS birth_date
)
FROM (SELECT nullif(COLUMNS(*), '') FROM master_build)
WHERE (
    birth_date IS NULL
        AND (last_name IS NULL OR last_name = 'WASTEWATER') AND (first_name IS NULL OR first_name = 'WASTEWATER')
    OR last_name IN ('PT', 'VERIFICATION') AND (birth_date IS NULL OR birth_date = '2001-01-01')
) IS NOT TRUE
