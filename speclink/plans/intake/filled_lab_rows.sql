-- The lab rows that aren't empty, with typed dates and the number of unreadable ones.
-- uses: tidy_lab_rows
WITH filled AS (
    SELECT * FROM tidy_lab_rows
    WHERE row_no NOT IN (SELECT row_no FROM tidy_lab_rows WHERE COLUMNS(* EXCLUDE (row_no)) IS NULL)
), dates AS (
    SELECT
        row_no,
        try_cast(
            regexp_extract(
                regexp_replace(COLUMNS('^date_|^birth_date$'), '^0000', 'year 0'), '^(\d{4}-\d\d-\d\d)( |$)', 1
            ) AS DATE
        )
    FROM filled
)
SELECT
    cell.* REPLACE (
        typed.date_collected AS date_collected,
        typed.date_received AS date_received,
        typed.date_approved AS date_approved,
        typed.birth_date AS birth_date
    ),
    (cell.date_collected IS NOT NULL AND typed.date_collected IS NULL)::INT
        + (cell.date_received IS NOT NULL AND typed.date_received IS NULL)::INT
        + (cell.date_approved IS NOT NULL AND typed.date_approved IS NULL)::INT
        + (cell.birth_date IS NOT NULL AND typed.birth_date IS NULL)::INT AS bad_dates
FROM filled AS cell JOIN dates AS typed USING (row_no)
