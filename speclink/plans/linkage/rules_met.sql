-- One row per linked pair and rule that it meets.
-- uses: portal_links, rule_matches, date_window_links, rule_order
SELECT *
FROM (
    SELECT record_id, lims_id, 'lwp' AS rule FROM portal_links
    UNION ALL SELECT record_id, lims_id, rule FROM rule_matches
    UNION ALL SELECT record_id, lims_id, '6' FROM date_window_links
) JOIN rule_order USING (rule)
