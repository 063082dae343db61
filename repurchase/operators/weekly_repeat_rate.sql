-- Share of a week's buyers who buy again the next week.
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
cw AS (SELECT DISTINCT contact_key, CAST(date_trunc('week', date_key) AS DATE) AS wk FROM log WHERE date_key IS NOT NULL)
SELECT a.wk AS week_start,
       CAST(count(*) AS BIGINT) AS n_active,
       CAST(count(b.contact_key) AS BIGINT) AS n_returning,
       CAST(count(b.contact_key) AS DOUBLE) / count(*) AS repeat_rate
FROM cw a LEFT JOIN cw b ON a.contact_key = b.contact_key AND b.wk = a.wk + INTERVAL 7 DAY
GROUP BY a.wk
