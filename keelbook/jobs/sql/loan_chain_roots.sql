WITH RECURSIVE chain AS (
    SELECT transaction_id, if(related_id IS NULL, 'rooted', 'dangling') AS status, transaction_id AS root_id, 0 AS depth
    FROM loan_transactions
    WHERE related_id IS NULL OR related_id NOT IN (SELECT transaction_id FROM loan_transactions)
    UNION ALL
    SELECT t.transaction_id, status, root_id, depth + 1
    FROM loan_transactions t JOIN chain ON t.related_id = chain.transaction_id
)
SELECT transaction_id, status AS chain_status, root_id, depth, count(*) OVER (PARTITION BY root_id) AS chain_size,
       sum(coalesce(credit, 0)::DECIMAL(38,8) - coalesce(debit, 0))
           OVER (PARTITION BY root_id, lower(rtrim(currency, ' '))) AS chain_balance
FROM chain JOIN loan_transactions USING (transaction_id)
UNION ALL
SELECT transaction_id, 'cycle', NULL, NULL, NULL, NULL FROM loan_transactions ANTI JOIN chain USING (transaction_id)
