-- uses: specimen_runs
WITH usable AS (
    SELECT lims_id, name[:-3] AS target, name[-1]::INT AS run, value
    FROM (UNPIVOT specimen_runs ON COLUMNS('^(?:sars|influenza)'))
    WHERE regexp_matches(value, '[a-z]')
), latest AS (
    SELECT
        lims_id,
        arg_max(value, run) FILTER (target = 'sars_cov_2') AS cov,
        arg_max(value, run) FILTER (target = 'influenza_virus_a') AS flu_a,
        arg_max(value, run) FILTER (target = 'influenza_virus_b') AS flu_b,
        max(run) FILTER (target = 'sars_cov_2') AS cov_run
    FROM specimen_runs LEFT JOIN usable USING (lims_id)
    GROUP BY lims_id
)
SELECT
    lims_id,
    cov.replace('positive 2019-ncov', 'sars-cov2 positive')
        .regexp_replace('^detected$', 'sars-cov2 positive')
        .replace('presumptive positive', 'sars-cov2 positive')
        .replace('negative', 'sars-cov2 negative')
        .regexp_replace('^not detected$', 'sars-cov2 negative')
        .replace('inconclusive', 'sars-cov2 inconclusive')
        .replace('invalid', 'invalid sample')
        .replace('not tested', 'sample not tested') AS test_result_cov,
    CASE flu_a
        WHEN 'detected' THEN 'influenza a positive'
        WHEN 'not detected' THEN 'influenza a negative'
        WHEN 'invalid' THEN 'invalid sample'
        WHEN 'not tested' THEN 'sample not tested'
        ELSE flu_a
    END AS test_result_flu_a,
    CASE flu_b
        WHEN 'detected' THEN 'influenza b positive'
        WHEN 'not detected' THEN 'influenza b negative'
        WHEN 'invalid' THEN 'invalid sample'
        WHEN 'not tested' THEN 'sample not tested'
        ELSE flu_b
    END AS test_result_flu_b,
    cov_run
FROM latest
