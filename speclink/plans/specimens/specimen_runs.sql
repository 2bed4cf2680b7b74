-- uses: clean_lab_rows, subsample_runs, subsample_results
WITH chosen AS (
    SELECT * FROM subsample_runs JOIN subsample_results USING (lims_id, lims_subsample_id)
    QUALIFY lims_subsample_id = min(lims_subsample_id) OVER (PARTITION BY lims_id, run_number)
)
SELECT
    specimen.lims_id,
    r1.lims_subsample_id AS run_1, r1.sars_cov_2 AS sars_cov_2_1,
    r1.influenza_virus_a AS influenza_virus_a_1, r1.influenza_virus_b AS influenza_virus_b_1,
    r2.lims_subsample_id AS run_2, r2.sars_cov_2 AS sars_cov_2_2,
    r2.influenza_virus_a AS influenza_virus_a_2, r2.influenza_virus_b AS influenza_virus_b_2,
    r3.lims_subsample_id AS run_3, r3.sars_cov_2 AS sars_cov_2_3,
    r3.influenza_virus_a AS influenza_virus_a_3, r3.influenza_virus_b AS influenza_virus_b_3,
    r4.lims_subsample_id AS run_4, r4.sars_cov_2 AS sars_cov_2_4,
    r4.influenza_virus_a AS influenza_virus_a_4, r4.influenza_virus_b AS influenza_virus_b_4,
    r5.lims_subsample_id AS run_5, r5.sars_cov_2 AS sars_cov_2_5,
    r5.influenza_virus_a AS influenza_virus_a_5, r5.influenza_virus_b AS influenza_virus_b_5,
    r6.lims_subsample_id AS run_6, r6.sars_cov_2 AS sars_cov_2_6,
    r6.influenza_virus_a AS influenza_virus_a_6, r6.influenza_virus_b AS influenza_virus_b_6
FROM (SELECT DISTINCT lims_id FROM clean_lab_rows WHERE lims_id IS NOT NULL) AS specimen
LEFT JOIN chosen AS r1 ON r1.lims_id = specimen.lims_id AND r1.run_number = 1
LEFT JOIN chosen AS r2 ON r2.lims_id = specimen.lims_id AND r2.run_number = 2
LEFT JOIN chosen AS r3 ON r3.lims_id = specimen.lims_id AND r3.run_number = 3
LEFT JOIN chosen AS r4 ON r4.lims_id = specimen.lims_id AND r4.run_number = 4
LEFT JOIN chosen AS r5 ON r5.lims_id = specimen.lims_id AND r5.run_number = 5
LEFT JOIN chosen AS r6 ON r6.lims_id = specimen.lims_id AND r6.run_number = 6
