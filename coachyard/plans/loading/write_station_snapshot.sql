-- Control totals of the nine stored tables.
SELECT 'companies' AS table_name, count(*) AS row_count, min(company_id) AS min_id,
       max(company_id) AS max_id, coalesce(sum(company_revenue), 0)::DECIMAL(20,2) AS control_total
FROM companies
UNION ALL SELECT 'buses', count(*), min(bus_id), max(bus_id),
                 coalesce(sum(travelled_distance), 0)::DECIMAL(20,2) FROM buses
UNION ALL SELECT 'trips', count(*), min(trip_id), max(trip_id),
                 coalesce(sum(distance), 0)::DECIMAL(20,2) FROM trips
UNION ALL SELECT 'tickets', count(*), min(ticket_id), max(ticket_id),
                 coalesce(sum(price), 0)::DECIMAL(20,2) FROM tickets
UNION ALL SELECT 'booking_details', count(*), min(booking_id), max(booking_id), NULL
          FROM booking_details
UNION ALL SELECT 'bookings', count(*), min(booking_id), max(booking_id), NULL FROM bookings
UNION ALL SELECT 'payments', count(*), min(payment_id), max(payment_id),
                 coalesce(sum(payment_amount), 0)::DECIMAL(20,2) FROM payments
UNION ALL SELECT 'ticket_extensions', count(*), min(extension_id), max(extension_id),
                 coalesce(sum(extension_fees), 0)::DECIMAL(20,2) FROM ticket_extensions
UNION ALL SELECT 'refunds', count(*), min(refund_id), max(refund_id),
                 coalesce(sum(refund_amount), 0)::DECIMAL(20,2) FROM refunds
