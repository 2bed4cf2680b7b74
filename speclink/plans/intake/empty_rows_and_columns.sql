-- uses: tidy_requests, tidy_cancellations, tidy_lab_rows, tidy_orders
WITH counts AS (
    SELECT
        'test_requests' AS source, name AS column_name, value AS filled,
        (SELECT count(*) FROM tidy_requests WHERE COLUMNS(*) IS NULL) AS empty_rows,
        (SELECT count(*) FROM tidy_requests) AS all_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM tidy_requests) ON COLUMNS(*))
    UNION ALL
    SELECT
        'cancellations' AS source, name AS column_name, value AS filled,
        (SELECT count(*) FROM tidy_cancellations WHERE COLUMNS(* EXCLUDE (row_no)) IS NULL) AS empty_rows,
        (SELECT count(*) FROM tidy_cancellations) AS all_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_no))) FROM tidy_cancellations) ON COLUMNS(*))
    UNION ALL
    SELECT
        'lab_results' AS source, name AS column_name, value AS filled,
        (SELECT count(*) FROM tidy_lab_rows WHERE COLUMNS(* EXCLUDE (row_no)) IS NULL) AS empty_rows,
        (SELECT count(*) FROM tidy_lab_rows) AS all_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_no))) FROM tidy_lab_rows) ON COLUMNS(*))
    UNION ALL
    SELECT
        'portal_orders' AS source, name AS column_name, value AS filled,
        (SELECT count(*) FROM tidy_orders WHERE COLUMNS(*) IS NULL) AS empty_rows,
        (SELECT count(*) FROM tidy_orders) AS all_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM tidy_orders) ON COLUMNS(*))
)
SELECT source, column_name, filled, filled = 0 AS dropped, empty_rows, all_rows - empty_rows AS kept_rows FROM counts
