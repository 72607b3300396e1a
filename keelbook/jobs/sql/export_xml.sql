SELECT * REPLACE (
           regexp_replace(note, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '', 'g') AS note,
           regexp_replace(currency, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '', 'g') AS currency
       ),
       4 + (credit IS NOT NULL)::INT + (debit IS NOT NULL)::INT + (note IS NOT NULL)::INT
         + (related_id IS NOT NULL)::INT AS attribute_count
FROM loan_transactions
