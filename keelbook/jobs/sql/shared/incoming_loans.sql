-- The inbox's loan objects that convert, with defaults for absent fields.
SELECT file_path, position, (object ->> 'transaction_id')::BIGINT AS transaction_id,
       (object ->> 'customer_id')::BIGINT AS customer_id, (object ->> 'credit')::DECIMAL(18,8) AS credit,
       (object ->> 'debit')::DECIMAL(18,8) AS debit, object ->> 'note' AS note,
       if(json_exists(object, '$.posted_at'), object ->> 'posted_at', '2023-02-01')::TIMESTAMP AS posted_at,
       if(json_exists(object, '$.currency'), object ->> 'currency', 'USD') AS currency,
       (object ->> 'related_id')::BIGINT AS related_id,
       NOT json_exists(object, '$.currency') AS currency_defaulted,
       NOT json_exists(object, '$.posted_at') AS posted_at_defaulted,
       customer_id IS NOT NULL AND posted_at IS NOT NULL AND currency IS NOT NULL AS insertable
FROM judged_objects
WHERE table_name = 'loan_transactions' AND snapshot_no = 0 AND NOT bad
