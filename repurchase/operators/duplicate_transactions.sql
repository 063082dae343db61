-- Transaction ids on two or more rows.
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
SELECT transaction,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (contact_key, date_key, is_online, core_quantity, other_quantity, core_revenue, other_revenue)) AS BIGINT) AS n_versions,
       min(received_at) AS first_received,
       max(received_at) AS last_received
FROM log WHERE transaction IS NOT NULL GROUP BY transaction HAVING count(*) >= 2
