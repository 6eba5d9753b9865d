WITH stored AS (SELECT * REPLACE (unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total)
FROM cancellation_items)
SELECT *, false AS appended FROM stored
UNION ALL SELECT *, true FROM (FROM ${build_cancellation_items} EXCEPT ALL FROM stored)
