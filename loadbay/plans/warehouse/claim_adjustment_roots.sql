WITH RECURSIVE traced AS (
    SELECT claim_id, if(prior_claim_id IS NULL, 'rooted', 'dangling') AS state,
        claim_id AS root_claim_id, 0::BIGINT AS depth
    FROM current_claims c
        WHERE NOT EXISTS (FROM current_claims p WHERE p.claim_id = c.prior_claim_id)
    UNION ALL
    SELECT c.claim_id, state, root_claim_id, depth + 1
    FROM traced t JOIN current_claims c ON c.prior_claim_id = t.claim_id
)
SELECT claim_id, coalesce(state, 'cyclic') AS state, root_claim_id, depth
FROM current_claims LEFT JOIN traced USING (claim_id)
