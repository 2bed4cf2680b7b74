-- Every lab row, with trimmed text and real nulls.
SELECT row_no, lims_id, nullif(nullif(trim(COLUMNS(* EXCLUDE (row_no, lims_id)), ' ' || chr(9)), ''), '/  /')
FROM lab_results
