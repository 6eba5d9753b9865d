-- Each record below a header, with the list of its eight field contents if it is well formed.
SELECT *,
       CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){8}') THEN [
           CASE WHEN content NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
                THEN content END
           FOR content IN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       ] END AS fields
FROM csv_records
WHERE line_no <> 1
