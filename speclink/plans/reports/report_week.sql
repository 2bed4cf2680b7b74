-- The specimens received in the report week.
-- uses: reportable_specimens
SELECT * FROM reportable_specimens WHERE date_received BETWEEN DATE '2020-09-03' AND DATE '2020-09-10'
