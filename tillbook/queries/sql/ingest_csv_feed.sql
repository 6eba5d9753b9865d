SELECT * EXCLUDE (file_name) REPLACE (unit_price::DOUBLE AS unit_price) FROM ${typed_records}
