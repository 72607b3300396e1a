WITH active AS (
    SELECT customer_id, lower(rtrim(currency, ' ')) AS currency, date_trunc('month', posted_at)::DATE AS month_start,
           count(*) AS postings, sum(credit) AS credit, sum(debit) AS debit
    FROM loan_transactions
    GROUP BY ALL
), months AS (
    SELECT customer_id, currency,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM active
    GROUP BY customer_id, currency
), filled AS (
    SELECT customer_id, currency, month_start, coalesce(postings, 0) AS transactions,
           coalesce(credit, 0) AS credits, coalesce(debit, 0) AS debits
    FROM months LEFT JOIN active USING (customer_id, currency, month_start)
)
SELECT customer_id, currency, month_start, transactions,
       sum(credits - debits) OVER account - credits + debits AS opening_balance, credits, debits,
       sum(credits - debits) OVER account AS closing_balance
FROM filled
WINDOW account AS (PARTITION BY customer_id, currency ORDER BY month_start)
