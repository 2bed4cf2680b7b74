-- uses: clean_lab_rows, subsample_runs, specimen_runs, final_results
WITH first_rows AS (
    SELECT clean_lab_rows.* EXCLUDE (row_no, lims_subsample_id, analyte_name, test_result, result_comment)
    FROM clean_lab_rows LEFT JOIN subsample_runs USING (lims_id, lims_subsample_id)
    QUALIFY row_number() OVER (PARTITION BY lims_id ORDER BY run_number NULLS LAST, row_no) = 1
)
SELECT * EXCLUDE (cov_run)
FROM first_rows JOIN specimen_runs USING (lims_id) JOIN final_results USING (lims_id)
