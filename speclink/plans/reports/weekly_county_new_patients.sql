-- uses: first_positives
SELECT county, count(*) AS new_patients FROM first_positives WHERE in_week GROUP BY ALL
