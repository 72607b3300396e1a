SELECT * FROM incoming_loans
