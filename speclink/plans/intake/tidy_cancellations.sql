-- Every row of the cancel list, with trimmed text and real nulls.
SELECT row_no, nullif(nullif(trim(COLUMNS(* EXCLUDE (row_no)), ' ' || chr(9)), ''), 'NA')
FROM cancellations
