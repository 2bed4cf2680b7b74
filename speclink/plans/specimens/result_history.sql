-- uses: clean_lab_rows, subsample_runs
WITH subsamples_so_far AS (
    SELECT
        step.lims_id, step.row_no, entered.run_number, entered.lims_subsample_id,
        arg_max(entered.test_result, entered.row_no) FILTER (entered.analyte_name = 'sars-cov-2') AS cov,
        arg_max(entered.test_result, entered.row_no) FILTER (entered.analyte_name = 'rnase p') AS control
    FROM clean_lab_rows AS step
    JOIN (FROM clean_lab_rows JOIN subsample_runs USING (lims_id, lims_subsample_id)) AS entered
        ON entered.lims_id = step.lims_id AND entered.row_no <= step.row_no AND entered.run_number IS NOT NULL
    GROUP BY ALL
), runs_so_far AS (
    SELECT *, if(control = 'invalid', 'invalid', cov) AS result
    FROM subsamples_so_far
    QUALIFY lims_subsample_id = min(lims_subsample_id) OVER (PARTITION BY lims_id, row_no, run_number)
), states AS (
    SELECT
        lims_id,
        row_no,
        (arg_max(result, run_number) FILTER (regexp_matches(result, '[a-z]')))
            .replace('positive 2019-ncov', 'sars-cov2 positive')
            .regexp_replace('^detected$', 'sars-cov2 positive')
            .replace('presumptive positive', 'sars-cov2 positive')
            .replace('negative', 'sars-cov2 negative')
            .regexp_replace('^not detected$', 'sars-cov2 negative')
            .replace('inconclusive', 'sars-cov2 inconclusive')
            .replace('invalid', 'invalid sample')
            .replace('not tested', 'sample not tested') AS test_result_cov
    FROM runs_so_far
    GROUP BY lims_id, row_no
), changes AS (
    SELECT *, lag(test_result_cov) OVER (PARTITION BY lims_id ORDER BY row_no) AS previous_result
    FROM states
    QUALIFY previous_result IS DISTINCT FROM test_result_cov
)
SELECT
    lims_id,
    (row_number() OVER in_order)::INT AS version,
    row_no AS from_row_no,
    lead(row_no) OVER in_order AS to_row_no,
    previous_result,
    test_result_cov
FROM changes
WINDOW in_order AS (PARTITION BY lims_id ORDER BY row_no)
