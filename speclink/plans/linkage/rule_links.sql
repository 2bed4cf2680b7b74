-- uses: rule_matches
SELECT
    record_id,
    lims_id,
    bool_or(rule = '1') AS rule_1,
    bool_or(rule = '1.1') AS rule_1_1,
    bool_or(rule = '2') AS rule_2,
    bool_or(rule = '3') AS rule_3,
    bool_or(rule = '3.1') AS rule_3_1,
    bool_or(rule = '4') AS rule_4,
    bool_or(rule = '5') AS rule_5
FROM rule_matches
GROUP BY record_id, lims_id
