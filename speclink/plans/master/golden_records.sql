-- uses: merged_master
SELECT
    record_id, lims_id, date_collected, mrn, birth_date, last_name, first_name, sex, submitter_name, county, city, state
FROM merged_master
