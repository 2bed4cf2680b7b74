-- uses: result_series
WITH layered AS (
    SELECT
        *,
        (row_number() OVER (
            PARTITION BY date_received
            ORDER BY
                list_position(
                    [
                        'sars-cov2 positive', 'sars-cov2 inconclusive', 'invalid sample', 'sample not tested', 'UNRUN',
                        'sars-cov2 negative'
                    ],
                    coalesce(test_result_cov, 'UNRUN')
                ) NULLS LAST,
                test_result_cov
        ))::INT AS layer
    FROM result_series
)
SELECT
    point.*,
    coalesce(sum(below.n), 0)::BIGINT AS n_below,
    if(point.cum_result IS NULL, NULL, coalesce(sum(below.cum_result), 0))::BIGINT AS cum_below
FROM layered AS point
LEFT JOIN layered AS below ON below.date_received = point.date_received AND below.layer < point.layer
GROUP BY point.date_received, point.test_result_cov, point.n, point.sevendayavg, point.cum_result, point.layer
