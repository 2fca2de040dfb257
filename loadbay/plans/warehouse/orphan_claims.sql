SELECT file_id, line_pos, fields[1] AS claim_id, fields[2] AS member_id, member_file_id,
    if(member_file_id IS NULL, 'no_snapshot', 'unknown_member') AS reason
FROM (
    SELECT c.file_id, m.file_id AS member_file_id
    FROM (FROM daily WHERE table_name = 'CLAIM') c
        ASOF LEFT JOIN (FROM daily WHERE table_name = 'MEMBER') m
        ON c.site_id = m.site_id AND c.data_date >= m.data_date
) JOIN numbered claim USING (file_id)
WHERE fields[2] <> ''
    AND NOT EXISTS (FROM numbered m WHERE m.file_id = member_file_id
        AND m.fields[1] = claim.fields[2])
