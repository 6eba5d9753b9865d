SELECT count(*) AS rules, count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'WARN') AS warnings,
       count(*) FILTER (status = 'FAIL') AS errors
FROM ${validate_stage_files}
WHERE source = 'suspect_lines'
