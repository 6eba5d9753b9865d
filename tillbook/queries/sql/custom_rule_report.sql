WITH counts AS (
    SELECT count(*) AS rows_checked, unnest([
        {'rule_name': 'shipdate_present', 'severity': 'error', 'rows_failed': count(*) - count(l_shipdate)},
        ('flag_not_blank', 'error', count(*) FILTER (coalesce(trim(l_returnflag, ${white_space}), '') = '')),
        ('status_pattern', 'error', count(*) FILTER (regexp_full_match(l_linestatus, '[A-Z]') IS NOT TRUE)),
        ('quantity_in_range', 'error', count(*) FILTER (l_quantity NOT BETWEEN 1 AND 50)),
        ('line_key_unique', 'error', count(*) - count(DISTINCT [l_orderkey, l_linenumber])),
        ('price_in_range', 'warning', count(*) FILTER (l_extendedprice NOT BETWEEN 0 AND 100000)),
        ('tax_within_discount', 'warning', count(*) FILTER (l_tax > l_discount OR isnan(l_tax + l_discount)))
    ], recursive := true)
    FROM lineitem
)
SELECT rule_name, severity, rows_checked, rows_failed,
       (20000 * (rows_checked - rows_failed) + rows_checked) // nullif(2 * rows_checked, 0) / 100 AS pass_rate,
       CASE WHEN rows_failed = 0 THEN 'PASS' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status
FROM counts
