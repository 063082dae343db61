-- Lowest and highest value over both weekly series.
WITH log AS (
  SELECT CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
              THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)
         END AS contact_key,
         transaction, date_key, coalesce(is_online = 'Y', false) AS is_online,
         core_quantity, other_quantity, core_revenue, other_revenue,
         core_quantity + other_quantity AS total_quantity,
         core_revenue + other_revenue AS total_revenue,
         received_at
  FROM (SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(contact_key, '^\s+|\s+$', '', 'g'), '^(?i)urn:uuid:', ''), '[{}-]', '', 'g')) AS h
        FROM purchase_log) raw
),
w AS (
  SELECT CAST(coalesce(sum(total_quantity), 0) AS DECIMAL(38, 2)) AS q,
         CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38, 2)) AS r
  FROM log WHERE date_key IS NOT NULL GROUP BY CAST(date_trunc('week', date_key) AS DATE)
)
SELECT CAST(least(min(q), min(r)) AS DECIMAL(38, 2)) AS total_min,
       CAST(greatest(max(q), max(r)) AS DECIMAL(38, 2)) AS total_max
FROM w
