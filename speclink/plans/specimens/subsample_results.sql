-- uses: clean_lab_rows
WITH latest AS (
    SELECT
        lims_id,
        lims_subsample_id,
        arg_max(test_result, row_no) FILTER (analyte_name = 'sars-cov-2') AS cov,
        arg_max(test_result, row_no) FILTER (analyte_name = 'influenza virus a') AS flu_a,
        arg_max(test_result, row_no) FILTER (analyte_name = 'influenza virus b') AS flu_b,
        arg_max(test_result, row_no) FILTER (analyte_name = 'rnase p') AS control
    FROM clean_lab_rows
    WHERE lims_id IS NOT NULL AND lims_subsample_id IS NOT NULL
    GROUP BY lims_id, lims_subsample_id
)
SELECT
    lims_id,
    lims_subsample_id,
    if(control = 'invalid', 'invalid', cov) AS sars_cov_2,
    if(control = 'invalid', 'invalid', flu_a) AS influenza_virus_a,
    if(control = 'invalid', 'invalid', flu_b) AS influenza_virus_b,
    control
FROM latest
