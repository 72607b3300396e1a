SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM customer_groups
