-- uses: clean_lab_rows, filled_lab_rows
SELECT row_no, 'no_specimen_id' AS fault, lims_id FROM clean_lab_rows WHERE lims_id IS NULL
UNION ALL
SELECT row_no, 'no_subsample_id', lims_id FROM clean_lab_rows WHERE lims_subsample_id IS NULL
UNION ALL
SELECT row_no, 'unknown_suffix', lims_id FROM clean_lab_rows
WHERE NOT regexp_matches(lims_subsample_id, '[0-9](|a|aa|b|ab|aaa|ba|c|ac|aaaa|d|ad)$')
UNION ALL
SELECT row_no, 'unreadable_date', lims_id FROM filled_lab_rows WHERE bad_dates > 0
UNION ALL
SELECT row_no, 'approved_before_received', lims_id FROM clean_lab_rows WHERE turnaround_time < 0
UNION ALL
SELECT row_no, 'received_before_collected', lims_id FROM clean_lab_rows WHERE date_received < date_collected
UNION ALL
SELECT row_no, 'received_in_future', lims_id FROM clean_lab_rows WHERE date_received > DATE '2020-09-11'
UNION ALL
SELECT row_no, 'conflicting_result', lims_id FROM clean_lab_rows AS this
WHERE EXISTS (
    SELECT 1 FROM clean_lab_rows AS other
    WHERE other.lims_id = this.lims_id AND other.lims_subsample_id = this.lims_subsample_id
        AND other.analyte_name = this.analyte_name AND other.test_result <> this.test_result
)
