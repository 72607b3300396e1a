WITH kept AS (
    SELECT *
    FROM incoming_loans ANTI JOIN loan_transactions USING (transaction_id)
    WHERE insertable
    QUALIFY transaction_id IS NULL OR row_number() OVER (PARTITION BY transaction_id ORDER BY file_path, position) = 1
), used AS (
    SELECT transaction_id FROM kept UNION ALL SELECT transaction_id FROM loan_transactions
)
SELECT coalesce(kept.transaction_id, (SELECT coalesce(max(transaction_id), 0) FROM used)
           + row_number() OVER (PARTITION BY kept.transaction_id ORDER BY file_path, position)) AS transaction_id,
       customer_id, credit, debit, note, posted_at, currency, related_id, file_path, position,
       kept.transaction_id IS NULL AS id_assigned
FROM kept
