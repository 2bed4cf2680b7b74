-- uses: clean_orders
SELECT record_id, lims_id, status AS portal_status, lwp_timestamp
FROM clean_orders
WHERE record_id IS NOT NULL AND lims_id IN (SELECT lims_id FROM lab_results)
QUALIFY row_number() OVER (
    PARTITION BY record_id, lims_id ORDER BY lwp_timestamp DESC NULLS LAST, status NULLS LAST
) = 1
