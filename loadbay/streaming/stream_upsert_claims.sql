SELECT claim_id, member_id, status_cd, billed_amt, update_date, file_id, data_date, versions
FROM current_claims
