-- The printed revenue report, line by line.
WITH companies_in_order AS (
    SELECT *, row_number() OVER (ORDER BY company_name, company_id) AS section_no
    FROM $company_revenue_totals
), amounts AS (
    SELECT company_id, year, month_name, [gross, extension_fees, refunds, net_revenue] AS figures
    FROM $company_monthly_revenue
    UNION ALL SELECT company_id, NULL, NULL, [net_revenue] FROM companies_in_order
    UNION ALL SELECT NULL, NULL, NULL, [coalesce(sum(net_revenue), 0)] FROM companies_in_order
), printed AS (
    SELECT *, [if(x < 0, '-', '') || chr(36) || format('{:,}', trunc(abs(x))::BIGINT)
               || right(x::VARCHAR, 3) FOR x IN figures] AS texts
    FROM amounts
), details AS (
    SELECT company_id,
           list(concat_ws(' ', rpad(year || '-' || month_name, 14, ' '), lpad(texts[1], 25, ' '),
                          lpad(texts[2], 25, ' '), lpad(texts[3], 25, ' '), lpad(texts[4], 27, ' '))
                ORDER BY year, month_name) AS lines
    FROM printed WHERE year IS NOT NULL GROUP BY company_id
), sections AS (
    SELECT section_no,
           [repeat(':', 120), '', 'Company: ' || company_name, '', repeat('=', 120),
            printf('%-14s %25s %25s %25s %27s', 'Year-Month', 'Gross Amount', 'Extension Fees',
                   'Refund Amount', 'Net Revenue'),
            repeat('=', 120)]
           || coalesce(d.lines, ['Company ' || company_name || ' is not found.'])
           || [repeat('=', 120), '', 'Total net revenue: ' || p.texts[1], '',
               repeat('-', 120), repeat('-', 120)] AS lines
    FROM companies_in_order c
    JOIN printed p ON p.company_id = c.company_id AND p.year IS NULL
    LEFT JOIN details d ON d.company_id = c.company_id
    UNION ALL
    SELECT (SELECT count(*) + 1 FROM companies_in_order),
           ['', 'Total revenue: ' || texts[1],
            'Total number of companies: ' || (SELECT count(*) FROM companies_in_order), '',
            repeat('=', 54) || 'End Of Report' || repeat('=', 53)]
    FROM printed WHERE company_id IS NULL
)
SELECT section_no, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
FROM sections
