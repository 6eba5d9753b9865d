-- What the two gates find in the relation `checked`, which has one `part`.
SELECT count(*) FILTER (status = 'FAIL') AS rules_failed,
       count(*) FILTER (status = 'WARN') AS rules_warned,
       (SELECT count(*) FROM ${invoice_checks} WHERE blocks_load) AS inconsistent_invoices
FROM ${rule_results}
