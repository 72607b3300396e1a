-- Each customer with the lowest id that it can reach through shared addresses and phone numbers.
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(rtrim(accounting_email, ' ')) AS contact
    FROM customer_master
    WHERE accounting_email LIKE '%@%'
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM customer_master
    WHERE length(contact) >= 7
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact)
), reach AS (
    SELECT customer_id, customer_id AS reached FROM customer_master
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY ALL
