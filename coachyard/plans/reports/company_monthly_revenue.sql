-- Monthly revenue per company over lines both extended and refunded.
SELECT * EXCLUDE (all_lines) FROM $monthly_revenue_by_rule WHERE NOT all_lines
