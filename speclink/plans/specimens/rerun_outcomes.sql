-- uses: reportable_specimens, specimen_runs
SELECT
    test_name,
    sars_cov_2_1 AS first_result,
    test_result_cov AS final_result,
    count(*) AS n_specimens,
    count(run_2) + count(run_3) + count(run_4) + count(run_5) + count(run_6) AS extra_runs
FROM reportable_specimens JOIN (SELECT lims_id, sars_cov_2_1 FROM specimen_runs) USING (lims_id)
WHERE coalesce(run_2, run_3, run_4, run_5, run_6) IS NOT NULL
GROUP BY ALL
