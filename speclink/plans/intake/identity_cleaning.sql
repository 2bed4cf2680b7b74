-- uses: tidy_requests, tidy_lab_rows, split_orders
WITH spellings AS (
    SELECT DISTINCT source, field, lower(value) AS read_value
    FROM (
        UNPIVOT (
            SELECT 'request' AS source, mrn, last_name, first_name FROM tidy_requests
            UNION ALL SELECT 'lab', mrn, last_name, first_name FROM tidy_lab_rows
            UNION ALL SELECT 'portal', mrn, last_name, first_name FROM split_orders
        ) ON mrn, last_name, first_name INTO NAME field VALUE value
    )
), unpunctuated AS (
    SELECT
        *,
        if(
            source = 'request' AND field = 'mrn',
            read_value.regexp_replace('^xxx-xx-', '').regexp_replace('^xx+', '')
                .regexp_replace('^mrn: ', '').regexp_replace('^0+', ''),
            read_value
        ).regexp_replace('\p{P}', ' ', 'g').replace('  ', ' ') AS plain
    FROM spellings
), corrected AS (
    SELECT
        *,
        CASE
            WHEN field = 'mrn' AND source <> 'request'
                THEN plain.regexp_replace('^xx+', '').regexp_replace('^mrn ', '').regexp_replace('^0+', '')
            WHEN field = 'last_name' AND source <> 'portal'
                THEN plain.regexp_replace('^c(hair|bearing)', 'c \1').regexp_replace('^stclair', 'st clair')
            ELSE plain
        END AS standard
    FROM unpunctuated
)
SELECT
    source, field, read_value,
    if(source = 'portal', trim(standard, ' ' || chr(9) || chr(10) || chr(13)), standard) AS clean_value
FROM corrected
