-- Each record below a header, with its status and, if that is ok, its values.
WITH judged AS (
    SELECT *,
           CASE WHEN fields IS NULL THEN 'bad_layout'
                WHEN list_bool_or([
                    NOT regexp_full_match(whole, '-?[0-9]+(\.0+)?')
                        OR try_cast(split_part(whole, '.', 1) AS BIGINT) IS NULL
                    FOR whole IN [fields[4], fields[7]] IF whole IS NOT NULL]) THEN 'bad_value'
                WHEN NOT regexp_full_match(fields[6], '-?0*[0-9]{1,8}(\.[0-9]{1,4}0*)?') THEN 'bad_value'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS ok
    FROM ${record_fields}
)
SELECT file_name, record_id, status, ok[1] AS invoice_no, ok[2] AS stock_code, ok[3] AS description,
       split_part(ok[4], '.', 1)::BIGINT AS quantity, ok[5] AS invoice_date, ok[6]::DECIMAL(12, 4) AS unit_price,
       split_part(ok[7], '.', 1)::BIGINT AS customer_id, ok[8] AS country
FROM judged
