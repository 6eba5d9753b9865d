SELECT reject_reason, count(*) AS row_count FROM ${clean_reject} GROUP BY ALL
