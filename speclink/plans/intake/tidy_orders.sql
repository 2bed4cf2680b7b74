-- Every portal order, with trimmed text and real nulls.
SELECT
    lims_id, dob, lwp_timestamp, date_collected, date_received, date_approved,
    nullif(
        trim(
            COLUMNS(* EXCLUDE (lims_id, dob, lwp_timestamp, date_collected, date_received, date_approved)),
            ' ' || chr(9)
        ),
        ''
    )
FROM portal_orders
