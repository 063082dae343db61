-- Customers ranked at most 100 by lifetime revenue.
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
SELECT CAST(rnk AS BIGINT) AS rank, contact_key, total_revenue, n_transactions FROM (
  SELECT contact_key,
         CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(29, 2)) AS total_revenue,
         CAST(count(*) AS BIGINT) AS n_transactions,
         rank() OVER (ORDER BY coalesce(sum(total_revenue), 0) DESC) AS rnk
  FROM log GROUP BY contact_key
) t WHERE rnk <= 100
