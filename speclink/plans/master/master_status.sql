-- uses: merged_master
SELECT record_id, lims_id, record_label, specimen_label, display_status AS status FROM merged_master
