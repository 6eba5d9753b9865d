WITH saved(report, row_no, label, amount) AS (
    SELECT '01_revenue_by_month', row_number() OVER (ORDER BY month NULLS FIRST), month, revenue
    FROM ${report_revenue_by_month}
    UNION ALL SELECT '02_top_products', row_number() OVER (ORDER BY revenue DESC, stock_code), stock_code, revenue
    FROM ${report_top_products}
    UNION ALL SELECT '03_top_customers', row_number() OVER (ORDER BY revenue DESC, customer_id), customer_id::VARCHAR,
           revenue
    FROM ${report_top_customers}
    UNION ALL SELECT '04_revenue_by_country', row_number() OVER (ORDER BY revenue DESC, country), country, revenue
    FROM ${report_revenue_by_country}
    UNION ALL SELECT '05_cancellation_rate', row_number() OVER (ORDER BY month NULLS FIRST), month,
           cancellation_rate_pct
    FROM ${report_cancellation_rate}
    UNION ALL SELECT '06_net_revenue_by_month', row_number() OVER (ORDER BY month NULLS FIRST), month, net_revenue
    FROM ${report_net_revenue_by_month}
    UNION ALL SELECT '07_top_products_net', place, stock_code, net_revenue FROM ${stream_top_products_net}
)
SELECT report, row_no::INT AS row_no, nullif(label, '') AS label, amount FROM saved
