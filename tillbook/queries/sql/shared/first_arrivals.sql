-- The distinct classified lines of all deliveries.
WITH feed AS (FROM arriving_lines)
SELECT * EXCLUDE (batch_id, received_at), min(received_at) AS first_received_at FROM ${classified_feed} GROUP BY ALL
