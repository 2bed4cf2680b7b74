-- uses: master_build
SELECT * EXCLUDE (covid_id) FROM master_build
