-- uses: clean_lab_rows
SELECT DISTINCT
    lims_id,
    lims_subsample_id,
    CASE
        WHEN regexp_matches(lims_subsample_id, '[0-9]$') THEN 1
        WHEN regexp_matches(lims_subsample_id, '[0-9]a$') THEN 2
        WHEN regexp_matches(lims_subsample_id, '[0-9](aa|b)$') THEN 3
        WHEN regexp_matches(lims_subsample_id, '[0-9](ab|aaa|ba)$') THEN 4
        WHEN regexp_matches(lims_subsample_id, '[0-9](c|ac|aaaa)$') THEN 5
        WHEN regexp_matches(lims_subsample_id, '[0-9](d|ad)$') THEN 6
    END AS run_number,
    coalesce(nullif(regexp_replace(lims_subsample_id, '[0-9]', '', 'g'), ''), '1') AS run_suffix
FROM clean_lab_rows
WHERE lims_id IS NOT NULL AND lims_subsample_id IS NOT NULL
