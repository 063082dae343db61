-- Per delivery week: rows, undated, late and future-dated rows.
SELECT CAST(date_trunc('week', received_at) AS DATE) AS delivery_week,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS n_null_date,
       CAST(count(*) FILTER (WHERE date_key IS NOT NULL AND
            date_diff('day', CAST(date_trunc('week', date_key) AS DATE), CAST(date_trunc('week', received_at) AS DATE)) > 7) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE date_key > received_at) AS BIGINT) AS n_future
FROM purchase_log GROUP BY 1
