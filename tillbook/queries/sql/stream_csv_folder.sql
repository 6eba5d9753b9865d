SELECT file_name, count(status) AS records, count(*) FILTER (status = 'ok') AS ok_records,
       count(*) FILTER (status = 'bad_layout') AS bad_layout_records,
       count(*) FILTER (status = 'bad_value') AS bad_value_records, coalesce(sum(${line_amount}), 0)::DOUBLE AS amount
FROM (SELECT DISTINCT file_name FROM csv_records) LEFT JOIN ${typed_records} USING (file_name)
GROUP BY file_name
