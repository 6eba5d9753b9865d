WITH cells AS (
    SELECT 'events' AS table_name, *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM events)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lineitem', *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM lineitem)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT table_name, column_name, cell.text,
           CASE WHEN cell.type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN try_cast(cell.text AS DOUBLE) END AS number,
           CASE WHEN isfinite(number) THEN number END AS finite,
           CASE WHEN cell.type = 'TIMESTAMP' THEN try_cast(cell.text AS TIMESTAMP) END AS moment
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE text END) AS distinct_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       min(moment) AS earliest, max(moment) AS latest
FROM typed
GROUP BY ALL
