-- uses: rules_met
SELECT record_id, lims_id, rule AS best_rule, rule_rank, split_part(rule, '.', 1) AS merge_confidence
FROM rules_met
QUALIFY rule_rank = min(rule_rank) OVER (PARTITION BY record_id, lims_id)
