(WITH feed AS (FROM raw_lines) SELECT 'raw_lines' AS feed, * FROM ${reports_of_feed})
UNION ALL
(WITH feed AS (SELECT * EXCLUDE (batch_id, received_at) FROM arriving_lines)
 SELECT 'arriving_lines' AS feed, * FROM ${reports_of_feed})
