-- Negative values in the ten columns that forbid them.
SELECT table_name, column_name, origin, id::VARCHAR AS row_key, number::DECIMAL(20,2) AS found_value
FROM (
    SELECT table_name, column_name, 'staged' AS origin, row_id AS id, number
    FROM $staged_cells WHERE non_negative AND problem IS NULL
    UNION ALL SELECT 'payments', 'payment_amount', 'stored', payment_id, payment_amount
              FROM payments
    UNION ALL SELECT 'ticket_extensions', 'extension_fees', 'stored', extension_id, extension_fees
              FROM ticket_extensions
    UNION ALL SELECT 'refunds', 'refund_amount', 'stored', refund_id, refund_amount FROM refunds
    UNION ALL SELECT 'companies', 'company_revenue', 'stored', company_id, company_revenue
              FROM companies
    UNION ALL SELECT 'buses', 'bus_capacity', 'stored', bus_id, bus_capacity FROM buses
    UNION ALL SELECT 'buses', 'bus_cc', 'stored', bus_id, bus_cc FROM buses
    UNION ALL SELECT 'buses', 'travelled_distance', 'stored', bus_id, travelled_distance FROM buses
    UNION ALL SELECT 'trips', 'available_seats', 'stored', trip_id, available_seats FROM trips
    UNION ALL SELECT 'tickets', 'price', 'stored', ticket_id, price FROM tickets
)
WHERE number < 0
