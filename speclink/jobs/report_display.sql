-- uses: weekly_report, weekly_received, weekly_tests_used, weekly_county_positives, weekly_released
-- uses: cumulative_status, cumulative_results, turnaround_distribution
WITH lines(table_name, line, headings, cells) AS (
    SELECT
        'weekly_report', row_number() OVER (ORDER BY date_received),
        ['Date Received', 'Samples Received', 'Samples Not Tested', 'SARS-COV2 Positive', 'SARS-COV2 Negative',
            'Rerun', 'Pending', 'Invalid Sample', 'Inconclusive'],
        [date_received::VARCHAR] || [
            format('{:,}', n)
            FOR n IN [received, sample_not_tested, positive, negative, rerun, pending, invalid, inconclusive]
        ]
    FROM weekly_report
    UNION ALL SELECT
        'weekly_received', row_number() OVER (ORDER BY date_received),
        ['Date Received', 'Count'], [date_received::VARCHAR, format('{:,}', n)]
    FROM weekly_received
    UNION ALL SELECT
        'weekly_tests_used', row_number() OVER (ORDER BY date_approved, test_name),
        ['Date Released', 'Test', 'Count'], [date_approved::VARCHAR, test_name, format('{:,}', n)]
    FROM weekly_tests_used
    UNION ALL SELECT
        'weekly_county_positives', row_number() OVER (ORDER BY county),
        ['County', 'Positive Tests'], [county, format('{:,}', positive_tests)]
    FROM weekly_county_positives
    UNION ALL SELECT
        'weekly_released', row_number() OVER (ORDER BY date_approved, date_received),
        ['Date Released', 'Date Sample Received', 'Count'],
        [date_approved::VARCHAR, date_received::VARCHAR, format('{:,}', n)]
    FROM weekly_released
    UNION ALL SELECT
        'cumulative_status', row_number() OVER (ORDER BY status),
        ['Specimen Status', 'Number of Samples'], [status, format('{:,}', n)]
    FROM cumulative_status
    UNION ALL SELECT
        'cumulative_results', row_number() OVER (ORDER BY display_rank, test_result_cov),
        ['Test Result', 'Number of Samples'], [test_result_cov, format('{:,}', n)]
    FROM cumulative_results
    UNION ALL SELECT
        'turnaround_distribution', row_number() OVER (ORDER BY turnaround_time),
        ['Turnaround Time in Days', 'Number of Samples', 'Percent'],
        [format('{:,}', turnaround_time), format('{:,}', n), printf('%.1f', "percent")]
    FROM turnaround_distribution
)
SELECT
    table_name,
    line::INT AS line,
    generate_subscripts(cells, 1)::INT AS column_no,
    unnest(headings) AS heading,
    coalesce(unnest(cells), 'NA') AS cell,
    'Weekly Report 2020/09/11' AS stamp
FROM lines
