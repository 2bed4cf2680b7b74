-- uses: linked_pairs
WITH RECURSIVE reaches (lims_id, other) AS (
    SELECT lims_id, lims_id FROM linked_pairs
    UNION
    SELECT reaches.lims_id, onward.lims_id
    FROM reaches
    JOIN linked_pairs AS via ON via.lims_id = reaches.other
    JOIN linked_pairs AS onward ON onward.record_id = via.record_id
)
SELECT
    record_id,
    lims_id,
    cluster_id,
    count(DISTINCT record_id) OVER (PARTITION BY cluster_id) AS n_records,
    count(DISTINCT lims_id) OVER (PARTITION BY cluster_id) AS n_specimens
FROM linked_pairs JOIN (SELECT lims_id, min(other) AS cluster_id FROM reaches GROUP BY lims_id) USING (lims_id)
