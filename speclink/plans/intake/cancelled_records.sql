-- uses: tidy_cancellations
SELECT record_id, if(lower(status_comment) = 'c', 'cancelled', 'sent elsewhere') AS status_comment
FROM (
    SELECT * FROM tidy_cancellations
    WHERE record_id IS NOT NULL OR status_comment IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY record_id)
)
WHERE lower(status_comment) IN ('c', 'se')
