SELECT *, count(*) AS copies FROM ${clean_normalize} GROUP BY ALL
