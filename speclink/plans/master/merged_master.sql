-- The master rows with their best values, labels and display status.
-- uses: master_sides
SELECT
    *,
    coalesce(lab.date_collected, request.date_collected) AS date_collected,
    coalesce(lab.mrn, request.mrn) AS mrn,
    coalesce(lab.birth_date, request.date_birth) AS birth_date,
    coalesce(lab.last_name, request.last_name) AS last_name,
    coalesce(lab.first_name, request.first_name) AS first_name,
    coalesce(lab.sex, (SELECT label FROM code_labels WHERE code_list = 'gender' AND code = request.gender)) AS sex,
    coalesce(lab.submitter_name, request.submitter) AS submitter_name,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'county' AND code = request.county), lab.county)
        AS county,
    coalesce(request.city, lab.city) AS city,
    (SELECT label FROM code_labels WHERE code_list = 'state' AND code = request.state) AS state,
    (record_id::TEXT).regexp_replace('^500000', 'wy').regexp_replace('^100000', 'wmci') AS record_label,
    CASE
        WHEN lab.test_name = 'xpert xpress sars-cov-2' THEN lims_id || 'X'
        WHEN lab.test_name IS NULL OR lab.test_name IN ('2019-ncov rrt-pcr', 'flu sc2 multiplex assay')
            THEN lims_id::TEXT
    END AS specimen_label,
    CASE
        WHEN status_comment IS NOT NULL THEN status_comment
        WHEN lab.test_result_cov = 'sample not tested' THEN 'Not Tested'
        WHEN status = 'in transit' THEN 'In Transit'
        WHEN status = 'receivedinlab' THEN 'Received In Lab'
        WHEN status = 'in process' THEN 'In Process'
        WHEN status = 'released' THEN 'Testing Completed'
    END AS display_status
FROM master_sides
