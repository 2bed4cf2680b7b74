-- uses: reportable_specimens
WITH assays (assay, test_name) AS (
    VALUES
        ('rtpcr', '2019-ncov rrt-pcr'), ('multiplex', 'flu sc2 multiplex assay'), ('xpert', 'xpert xpress sars-cov-2')
), manual AS (
    SELECT try_cast(run_date AS DATE) AS run_date, assay, sum(try_cast(samples AS BIGINT))::BIGINT AS manual_count
    FROM (SELECT lower(trim(COLUMNS(*), ' ' || chr(9))) FROM bench_counts) JOIN assays USING (assay)
    WHERE regexp_full_match(run_date, '\d{4}-\d\d-\d\d') AND try_cast(run_date AS DATE) >= DATE '0001-01-01'
        AND regexp_full_match(samples, '[0-9]{1,9}')
    GROUP BY ALL
), automated AS (
    SELECT date_approved AS run_date, assay, count(*) AS automated_count
    FROM reportable_specimens JOIN assays USING (test_name)
    WHERE date_approved IS NOT NULL AND test_result_cov <> 'sample not tested'
    GROUP BY ALL
)
SELECT *, coalesce(manual_count, 0) - coalesce(automated_count, 0) AS difference
FROM manual FULL JOIN automated USING (run_date, assay)
