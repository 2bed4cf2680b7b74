-- The master rows with their request and their specimen as structs.
-- uses: linked_pairs, portal_links, clean_requests, wide_specimens
SELECT
    record_id,
    lims_id,
    merge_confidence,
    coalesce(lab.status, portal_status) AS status,
    request.status_comment AS status_comment,
    nullif(
        concat_ws(
            '_', strftime(request.covid19_timestamp, '%Y-%m-%d %H:%M:%S'), strftime(lwp_timestamp, '%Y-%m-%d %H:%M:%S')
        ),
        ''
    ) AS covid19_timestamp,
    request,
    lab
FROM linked_pairs
LEFT JOIN portal_links USING (record_id, lims_id)
FULL JOIN (SELECT record_id, clean_requests AS request FROM clean_requests) USING (record_id)
FULL JOIN (SELECT lims_id, wide_specimens AS lab FROM wide_specimens) USING (lims_id)
