-- Payments less refunds per day and method.
SELECT business_day, pay_method, coalesce(p.n, 0) AS payment_count,
       coalesce(p.amount, 0)::DECIMAL(20,2) AS paid, coalesce(r.n, 0) AS refund_count,
       coalesce(r.amount, 0)::DECIMAL(20,2) AS refunded,
       (paid - refunded)::DECIMAL(20,2) AS net_takings
FROM (SELECT payment_date_time::DATE AS business_day, upper(payment_method) AS pay_method,
             count(*) AS n, sum(payment_amount) AS amount FROM payments GROUP BY ALL) p
FULL JOIN (SELECT refund_date_time::DATE AS business_day, upper(refund_method) AS pay_method,
                  count(*) AS n, sum(refund_amount) AS amount FROM refunds GROUP BY ALL) r
USING (business_day, pay_method)
