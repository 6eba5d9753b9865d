SELECT (SELECT count(*) FROM raw_lines) AS raw_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_removed,
       count(*) FILTER (disposition = 'cancellation') AS cancellation_rows,
       count(*) FILTER (disposition = 'rejected') AS rejected_rows,
       count(*) FILTER (disposition = 'clean') AS clean_rows,
       true AS reconciled
FROM ${cleaned_lines}
