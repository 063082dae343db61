-- Fourteen data-quality counts over the raw log.
WITH k AS (SELECT *, CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
              THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
         END AS canon FROM (SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(contact_key, '^\s+|\s+$', '', 'g'), '^(?i)urn:uuid:', ''), '[{}-]', '', 'g')) AS h
        FROM purchase_log) raw),
c AS (
  SELECT count(*) AS rows_,
         count(*) FILTER (WHERE transaction IS NULL) AS null_transaction,
         count(*) FILTER (WHERE date_key IS NULL) AS null_date_key,
         count(*) FILTER (WHERE is_online IS NULL) AS null_is_online,
         count(*) FILTER (WHERE core_quantity IS NULL) AS null_core_quantity,
         count(*) FILTER (WHERE other_quantity IS NULL) AS null_other_quantity,
         count(*) FILTER (WHERE core_revenue IS NULL) AS null_core_revenue,
         count(*) FILTER (WHERE other_revenue IS NULL) AS null_other_revenue,
         count(*) FILTER (WHERE canon IS NULL) AS invalid_key,
         count(*) FILTER (WHERE canon IS NOT NULL AND contact_key <> canon) AS noncanonical_key,
         count(*) FILTER (WHERE is_online IS NOT NULL AND is_online NOT IN ('Y', 'N')) AS flag_not_y_or_n,
         count(*) FILTER (WHERE core_quantity < 0 OR other_quantity < 0 OR core_revenue < 0 OR other_revenue < 0) AS negative_measure,
         count(*) FILTER (WHERE date_key > received_at) AS date_after_received
  FROM k
),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM purchase_log) x)
SELECT check_name, CAST(n AS BIGINT) AS n FROM (
  SELECT 'rows' AS check_name, rows_ AS n FROM c
  UNION ALL SELECT 'null_transaction', null_transaction FROM c
  UNION ALL SELECT 'null_date_key', null_date_key FROM c
  UNION ALL SELECT 'null_is_online', null_is_online FROM c
  UNION ALL SELECT 'null_core_quantity', null_core_quantity FROM c
  UNION ALL SELECT 'null_other_quantity', null_other_quantity FROM c
  UNION ALL SELECT 'null_core_revenue', null_core_revenue FROM c
  UNION ALL SELECT 'null_other_revenue', null_other_revenue FROM c
  UNION ALL SELECT 'exact_repeat_rows', rows_ - (SELECT n FROM d) FROM c
  UNION ALL SELECT 'invalid_key', invalid_key FROM c
  UNION ALL SELECT 'noncanonical_key', noncanonical_key FROM c
  UNION ALL SELECT 'flag_not_y_or_n', flag_not_y_or_n FROM c
  UNION ALL SELECT 'negative_measure', negative_measure FROM c
  UNION ALL SELECT 'date_after_received', date_after_received FROM c
) t
