-- uses: wide_specimens, clean_orders, unmatched_specimens, unmatched_requests, provider_call_list
-- uses: clinical_extract, master_build, master_export, new_matches, follow_up_list
-- uses: weekly_report, weekly_received, weekly_released, weekly_tests_used, weekly_results
-- uses: weekly_new_positives, weekly_county_positives, weekly_county_new_patients
SELECT 'wide_specimens' AS output, count(*) AS row_count FROM wide_specimens
UNION ALL SELECT 'clean_orders', count(*) FROM clean_orders
UNION ALL SELECT 'unmatched_specimens', count(*) FROM unmatched_specimens
UNION ALL SELECT 'unmatched_requests', count(*) FROM unmatched_requests
UNION ALL SELECT 'provider_call_list', count(*) FROM provider_call_list
UNION ALL SELECT 'clinical_extract', count(*) FROM clinical_extract
UNION ALL SELECT 'master_build', count(*) FROM master_build
UNION ALL SELECT 'master_export', count(*) FROM master_export
UNION ALL SELECT 'new_matches', count(*) FROM new_matches
UNION ALL SELECT 'follow_up_list', count(*) FROM follow_up_list
UNION ALL SELECT 'weekly_report', count(*) FROM weekly_report
UNION ALL SELECT 'weekly_received', count(*) FROM weekly_received
UNION ALL SELECT 'weekly_released', count(*) FROM weekly_released
UNION ALL SELECT 'weekly_tests_used', count(*) FROM weekly_tests_used
UNION ALL SELECT 'weekly_results', count(*) FROM weekly_results
UNION ALL SELECT 'weekly_new_positives', count(*) FROM weekly_new_positives
UNION ALL SELECT 'weekly_county_positives', count(*) FROM weekly_county_positives
UNION ALL SELECT 'weekly_county_new_patients', count(*) FROM weekly_county_new_patients
