-- uses: reportable_specimens
SELECT * EXCLUDE (date_approved, turnaround_time, test_name, run_2, run_3, run_4, run_5, run_6)
FROM reportable_specimens
WHERE date_approved IS NULL AND date_received < DATE '2020-09-11'
