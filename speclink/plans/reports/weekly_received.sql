-- uses: report_week
SELECT date_received, count(*) AS n FROM report_week GROUP BY ALL
