SELECT stock_code, description,
       if(regexp_full_match(upper(stock_code), 'AMAZONFEE|BANK CHARGES|C2|DOT|M|POST|S|GIFT_.*', 's'), 0, 1)
           AS is_product
FROM staged_lines
WHERE stock_code IS NOT NULL
GROUP BY stock_code, description
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
