-- The rules, strongest first.
SELECT * FROM (
    VALUES ('lwp', 1), ('1', 2), ('1.1', 3), ('2', 4), ('3', 5), ('3.1', 6), ('4', 7), ('5', 8), ('6', 9)
) AS ranks (rule, rule_rank)
