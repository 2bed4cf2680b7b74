-- uses: clean_lab_rows, subsample_runs
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER (ORDER BY lims_id, run_number NULLS LAST, row_no) AS place
    FROM clean_lab_rows JOIN subsample_runs USING (lims_id, lims_subsample_id)
    WHERE analyte_name IS NOT NULL
), analytes AS (
    SELECT
        analyte_name,
        analyte_name.replace('2019-ncov', '').regexp_replace('[^a-z0-9]+', '_', 'g').trim('_') AS stem,
        min(place) AS first_place,
        count(DISTINCT (lims_id, lims_subsample_id)) FILTER (test_result IS NOT NULL) AS n_subsamples
    FROM ordered
    GROUP BY analyte_name
), named(step, analyte_name, first_place, name, changed) AS (
    SELECT 0, *, true FROM (
        SELECT analyte_name, first_place, if(regexp_matches(stem, '^[a-z]'), stem, 'x' || stem) FROM analytes
        UNION ALL VALUES (NULL, -1, 'lims_id'), (NULL, 0, 'lims_subsample_id')
    )
    UNION ALL
    SELECT step + 1, analyte_name, first_place, name || if(turn > 1, '_' || turn, ''), bool_or(turn > 1) OVER ()
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY first_place) AS turn FROM named WHERE changed)
)
SELECT analyte_name, name AS column_name, n_subsamples
FROM named JOIN analytes USING (analyte_name)
WHERE NOT changed
