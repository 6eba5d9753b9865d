SELECT * EXCLUDE (has_customer, invoice_month)
         REPLACE (unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total)
FROM ${first_arrivals}
