-- uses: subsample_runs, subsample_results
SELECT
    lims_id,
    run_number,
    count(*) AS n_subsamples,
    string_agg(lims_subsample_id, ',' ORDER BY lims_subsample_id) AS subsample_ids,
    count(DISTINCT sars_cov_2) >= 2 AS results_differ
FROM subsample_runs JOIN subsample_results USING (lims_id, lims_subsample_id)
WHERE run_number IS NOT NULL
GROUP BY lims_id, run_number
HAVING count(*) >= 2
