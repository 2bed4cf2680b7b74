-- uses: clean_orders, portal_links, wide_specimens
WITH tried AS (
    SELECT * FROM clean_orders
    WHERE record_id IN (SELECT record_id FROM portal_links)
        AND (last_name IS NOT NULL OR first_name IS NOT NULL OR dob IS NOT NULL)
), known AS (
    SELECT record_id, lims_id FROM portal_links WHERE record_id IN (SELECT record_id FROM tried)
), compared AS (
    SELECT
        o.record_id,
        s.lims_id,
        o.mrn IS NOT DISTINCT FROM s.mrn AS same_mrn,
        o.mrn = s.mrn AS known_mrn,
        o.dob IS NOT DISTINCT FROM s.birth_date AS same_birth,
        o.last_name IS NOT DISTINCT FROM s.last_name AS same_last,
        o.first_name IS NOT DISTINCT FROM s.first_name AS same_first,
        (o.last_name IS NOT DISTINCT FROM s.first_name) AND (o.first_name IS NOT DISTINCT FROM s.last_name) AS swapped,
        left(o.last_name, 4) = left(s.last_name, 4) AS last_prefix,
        left(o.first_name, 4) = left(s.first_name, 4) AS first_prefix
    FROM tried AS o JOIN wide_specimens AS s ON o.date_collected IS NOT DISTINCT FROM s.date_collected
), found AS (
    SELECT DISTINCT record_id, lims_id, unnest([
        if(same_mrn AND same_birth AND same_last AND same_first, '1', NULL),
        if(same_mrn AND same_birth AND swapped, '1.1', NULL),
        if(same_mrn AND same_birth AND same_last, '2', NULL),
        if(same_mrn AND same_birth AND last_prefix, '3', NULL),
        if(same_birth AND swapped, '3.1', NULL),
        if(known_mrn AND last_prefix AND first_prefix, '4', NULL),
        if(same_birth AND same_last AND same_first, '5', NULL)
    ]) AS rule
    FROM compared
    WHERE same_mrn OR same_birth
), counted AS (
    SELECT rule, count(met.lims_id) AS pairs_found, count(known.lims_id) AS pairs_right
    FROM unnest(['1', '1.1', '2', '3', '3.1', '4', '5', 'any']) AS rules (rule)
    LEFT JOIN (FROM found UNION SELECT record_id, lims_id, 'any' FROM found WHERE rule IS NOT NULL) AS met USING (rule)
    LEFT JOIN known ON known.record_id = met.record_id AND known.lims_id = met.lims_id
    GROUP BY rule
)
SELECT
    *,
    pairs_right / nullif(pairs_found, 0) AS pair_precision,
    pairs_right / nullif(pairs_known, 0) AS pair_recall
FROM (SELECT *, (SELECT count(*) FROM known) AS pairs_known FROM counted)
