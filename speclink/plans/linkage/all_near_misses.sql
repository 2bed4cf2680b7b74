-- Every pair that the near-miss search aims to find, by comparing all rows that share a piece.
-- uses: unmatched_requests, unmatched_specimens
WITH signatures AS (
    SELECT true AS is_request, record_id AS id, concat_ws(' ', last_name, first_name, date_birth, mrn) AS signature
    FROM unmatched_requests WHERE record_id IS NOT NULL
    UNION
    SELECT false, lims_id, concat_ws(' ', last_name, first_name, birth_date, mrn) FROM unmatched_specimens
), pieces AS (
    SELECT *, count(*) OVER (PARTITION BY is_request, id, signature) AS size
    FROM (
        SELECT DISTINCT is_request, id, signature, substr(signature, start, 3) AS piece
        FROM (SELECT *, unnest(range(1, length(signature) - 1)) AS start FROM signatures)
    )
), compared AS (
    SELECT r.id AS record_id, s.id AS lims_id, count(*) / (r.size + s.size - count(*)) AS similarity
    FROM pieces AS r JOIN pieces AS s ON r.piece = s.piece AND r.is_request AND NOT s.is_request
    GROUP BY r.id, r.signature, r.size, s.id, s.size
)
SELECT record_id, lims_id, max(similarity) AS similarity FROM compared WHERE similarity >= 0.6 GROUP BY ALL
