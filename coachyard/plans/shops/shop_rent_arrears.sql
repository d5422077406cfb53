-- Shops with unpaid rent.
SELECT shop_id, count(*) AS bill_count, sum(amount)::DECIMAL(20,2) AS billed,
       count(*) FILTER (unpaid) AS unpaid_count,
       (sum(amount) FILTER (unpaid))::DECIMAL(20,2) AS arrears,
       (max(DATE '2026-02-01' - issued) FILTER (unpaid))::INT AS days_outstanding
FROM (
    SELECT v['shop_id']::BIGINT AS shop_id, v['collection_amount']::DECIMAL(10,2) AS amount,
           upper(v['collection_status']) != 'PAID' AS unpaid,
           v['issued_date']::TIMESTAMP::DATE AS issued
    FROM $first_sound_records WHERE table_name = 'rental_collections'
)
GROUP BY shop_id HAVING bool_or(unpaid)
