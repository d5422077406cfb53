-- Monthly revenue per company over all lines.
SELECT * EXCLUDE (all_lines) FROM $monthly_revenue_by_rule WHERE all_lines
