-- Newest dated row per customer by date, arrival, then transaction id.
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
)
SELECT contact_key, date_key, transaction, is_online, total_quantity, total_revenue, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_key
                               ORDER BY date_key DESC, received_at DESC, transaction DESC NULLS LAST,
                                        is_online DESC, total_quantity DESC NULLS LAST, total_revenue DESC NULLS LAST) AS rn
  FROM log WHERE date_key IS NOT NULL
) t WHERE rn = 1
