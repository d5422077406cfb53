-- Readable member rows in their declared types.
SELECT row_id, v['member_id']::BIGINT AS member_id, v['member_name'] AS member_name,
       v['member_dob']::TIMESTAMP AS member_dob, v['member_contact_no'] AS member_contact_no,
       v['member_ic'] AS member_ic, v['member_email'] AS member_email, v['state'] AS state,
       v['city'] AS city, v['registration_fees']::DECIMAL(5,2) AS registration_fees,
       v['joined_date']::TIMESTAMP AS joined_date,
       v['total_spending']::DECIMAL(10,2) AS total_spending, defaulted_columns, misfit_columns
FROM $staged_records WHERE table_name = 'members' AND outcome != 'UNREADABLE'
