-- uses: linked_pairs
SELECT
    lims_id,
    record_id,
    merge_confidence,
    count(*) OVER (PARTITION BY lims_id) AS n_links,
    count(*) OVER (PARTITION BY lims_id, rule_rank) >= 2 AS ambiguous
FROM linked_pairs
QUALIFY row_number() OVER (PARTITION BY lims_id ORDER BY rule_rank, record_id) = 1
