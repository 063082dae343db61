-- Distinct raw online-flag texts and their strict mapping.
SELECT is_online AS raw_value, coalesce(is_online = 'Y', false) AS is_online, CAST(count(*) AS BIGINT) AS n_rows
FROM purchase_log GROUP BY is_online
