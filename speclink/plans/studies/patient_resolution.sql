-- uses: reportable_specimens
WITH RECURSIVE ties AS (
    SELECT a.lims_id, b.lims_id AS other
    FROM reportable_specimens AS a JOIN reportable_specimens AS b USING (birth_date, last_name, first_name)
    UNION
    SELECT a.lims_id, b.lims_id
    FROM reportable_specimens AS a JOIN reportable_specimens AS b
        ON a.birth_date = b.birth_date AND a.last_name = b.first_name AND a.first_name = b.last_name
    UNION
    SELECT a.lims_id, b.lims_id
    FROM reportable_specimens AS a JOIN reportable_specimens AS b USING (lims_submitter_id, mrn)
    WHERE regexp_matches(mrn, '[1-9]') AND (a.birth_date = b.birth_date OR a.last_name = b.last_name)
), reaches (lims_id, other) AS (
    SELECT lims_id, lims_id FROM reportable_specimens
    UNION
    SELECT reaches.lims_id, ties.other FROM reaches JOIN ties ON ties.lims_id = reaches.other
)
SELECT lims_id, min(other) AS patient_key, count(*) AS n_specimens FROM reaches GROUP BY lims_id
