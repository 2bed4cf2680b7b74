-- uses: status_funnel, request_funnel, released_results, incoming_by_submitter
SELECT 'status' AS section, line, label, n, NULL::BIGINT AS total FROM status_funnel
UNION ALL
SELECT 'requests', (row_number() OVER (ORDER BY stage))::INT, stage, n, NULL FROM request_funnel
UNION ALL
SELECT 'results', (row_number() OVER (ORDER BY test_result_cov NULLS LAST))::INT AS line, test_result_cov, n, total
FROM released_results
QUALIFY line <= 6
UNION ALL
SELECT 'incoming', line, submitter_name, n, total FROM incoming_by_submitter WHERE line <= 6
