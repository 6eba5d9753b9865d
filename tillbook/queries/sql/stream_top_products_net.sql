SELECT (row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, stock_code))::INT AS place, *
FROM ${report_top_products_net}
