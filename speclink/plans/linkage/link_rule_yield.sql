-- uses: rule_order, rules_met
SELECT
    rule,
    count(lims_id) AS pairs_met,
    count(*) FILTER (is_best) AS pairs_best,
    count(*) FILTER (is_only) AS pairs_only,
    count(DISTINCT lims_id) AS specimens
FROM rule_order
LEFT JOIN (
    SELECT rule, lims_id, rule_rank = min(rule_rank) OVER pair AS is_best, count(*) OVER pair = 1 AS is_only
    FROM rules_met
    WINDOW pair AS (PARTITION BY record_id, lims_id)
) USING (rule)
GROUP BY rule
