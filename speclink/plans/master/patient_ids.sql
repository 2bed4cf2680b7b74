-- uses: master_sides
SELECT
    printf('%05d', row_number() OVER (ORDER BY birth_date NULLS LAST, last_name NULLS LAST, first_name NULLS LAST))
        AS covid_id,
    *
FROM (
    SELECT lab.birth_date, lab.last_name, lab.first_name, count(DISTINCT lims_id) AS n_specimens
    FROM master_sides
    GROUP BY ALL
)
