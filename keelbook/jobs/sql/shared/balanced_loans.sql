-- Loan transactions with their place and balance in their account.
SELECT *, lower(rtrim(currency, ' ')) AS folded_currency, row_number() OVER account AS entry_no,
       sum(coalesce(credit, 0)::DECIMAL(38,8) - coalesce(debit, 0)) OVER account AS balance
FROM loan_transactions
WINDOW account AS (PARTITION BY customer_id, lower(rtrim(currency, ' ')) ORDER BY posted_at, transaction_id)
