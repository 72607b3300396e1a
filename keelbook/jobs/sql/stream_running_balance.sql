SELECT transaction_id, customer_id, folded_currency AS currency, posted_at, entry_no, balance FROM balanced_loans
