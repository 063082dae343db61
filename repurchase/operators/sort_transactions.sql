-- The typed log numbered in time order, missing dates last.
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
SELECT CAST(row_number() OVER (ORDER BY date_key ASC NULLS LAST, contact_key, received_at, transaction ASC NULLS LAST) AS BIGINT) AS position,
       contact_key, transaction, date_key, total_quantity, total_revenue, received_at
FROM log
