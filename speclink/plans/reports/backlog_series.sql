-- uses: reportable_specimens
SELECT report_date, count(lims_id) AS waiting, (report_date - min(date_received))::INT AS oldest_days
FROM (SELECT unnest(generate_series(DATE '2020-03-04', DATE '2020-09-11', INTERVAL 1 DAY))::DATE AS report_date)
LEFT JOIN reportable_specimens
    ON date_received < report_date AND coalesce(date_approved, DATE '9999-12-31') > report_date
GROUP BY report_date
