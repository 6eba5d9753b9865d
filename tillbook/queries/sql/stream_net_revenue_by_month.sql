SELECT month, gross_revenue, cancellations, net_revenue FROM ${net_revenue_cube} WHERE level = 'month'
