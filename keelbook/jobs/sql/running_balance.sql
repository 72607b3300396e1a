SELECT transaction_id, customer_id, credit, debit, note, posted_at, currency, balance FROM balanced_loans
