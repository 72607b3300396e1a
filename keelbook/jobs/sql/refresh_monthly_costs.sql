WITH entries AS (
    SELECT car_id, spent_at, amount, true AS before, row_source <> 'FillUps' AS after FROM ledger
    UNION ALL
    SELECT car_id, filled_at, try_cast(round(cost_per_gallon::DECIMAL(19,4) * gallons, 4) AS DECIMAL(14,4)), false, true
    FROM upserted_fill_ups
)
SELECT car_id, year(spent_at)::INT AS year, month(spent_at)::INT AS month,
       sum(amount) FILTER (before) AS old_amount, sum(amount) FILTER (after) AS new_amount,
       count(*) FILTER (before) AS old_entries, count(*) FILTER (after) AS new_entries,
       old_amount IS DISTINCT FROM new_amount OR old_entries <> new_entries AS changed
FROM entries
GROUP BY 1, 2, 3
