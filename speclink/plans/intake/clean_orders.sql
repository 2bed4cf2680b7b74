-- uses: split_orders, identity_cleaning
WITH spellings AS (
    SELECT * FROM identity_cleaning WHERE source = 'portal'
), trimmed AS (
    SELECT
        lims_id, dob, lwp_timestamp, date_collected, date_received, date_approved,
        (SELECT clean_value FROM spellings WHERE field = 'last_name' AND read_value = last_name) AS last_name,
        (SELECT clean_value FROM spellings WHERE field = 'first_name' AND read_value = first_name) AS first_name,
        (SELECT clean_value FROM spellings WHERE field = 'mrn' AND read_value = lower(mrn)) AS mrn,
        trim(
            lower(COLUMNS(* EXCLUDE (
                lims_id, dob, lwp_timestamp, date_collected, date_received, date_approved, last_name, first_name, mrn
            ))),
            ' ' || chr(9) || chr(10) || chr(13)
        )
    FROM split_orders
)
SELECT * REPLACE (
    try_cast(regexp_extract(record_id, '^(oidwy)?([0-9]+)$', 2) AS BIGINT) AS record_id,
    regexp_replace(status, '^in', 'in ') AS status,
    CASE dead WHEN 'yes' THEN true WHEN 'no' THEN false END AS dead,
    CASE rapidtest WHEN 'yes' THEN true WHEN 'no' THEN false END AS rapidtest,
    CASE healthcare_work WHEN 'yes' THEN true WHEN 'no' THEN false END AS healthcare_work,
    CASE closecontact WHEN 'yes' THEN true WHEN 'no' THEN false END AS closecontact,
    CASE caretaker WHEN 'yes' THEN true WHEN 'no' THEN false END AS caretaker,
    CASE epirequest WHEN 'yes' THEN true WHEN 'no' THEN false END AS epirequest
)
FROM trimmed
