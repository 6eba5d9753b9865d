WITH numbers AS (
    UNPIVOT (SELECT '*' AS column_name, * FROM (SELECT count(*) AS row_count, 8 AS column_count FROM raw_lines),
                                               ${profile_duplicates}, ${profile_anomalies})
    ON COLUMNS(* EXCLUDE (column_name))::DOUBLE INTO NAME metric VALUE value
)
SELECT metric, column_name, value, NULL::TIMESTAMP AS moment FROM numbers
UNION ALL SELECT unnest(['null_count', 'null_percent']), column_name, unnest([null_count, null_percent]), NULL
FROM ${profile_nulls}
UNION ALL SELECT unnest(['min', 'max', 'mean']), column_name, unnest([min_value, max_value, mean_value]), NULL
FROM ${profile_numeric}
UNION ALL SELECT 'distinct_count', column_name, distinct_count, NULL FROM ${profile_distinct}
UNION ALL SELECT unnest(['earliest', 'latest']), 'invoice_date', NULL, unnest([start_ts, end_ts])
FROM ${profile_date_range}
