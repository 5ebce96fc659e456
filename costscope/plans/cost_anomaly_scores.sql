-- Median and MAD of each workspace's previous 28 daily costs (absent days 0), and the robust score.
WITH daily AS (
  SELECT u.usage_date AS d, u.workspace_id AS ws, CAST(COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS DOUBLE) AS y
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product
  GROUP BY 1, 2
),
first_day AS (SELECT MIN(usage_date) AS f FROM billing_usage),
targets AS (SELECT d, ws, y FROM daily, first_day WHERE date_diff('day', f, d) >= 28),
hist AS (
  SELECT t.d, t.ws, k.i, COALESCE(h.y, 0) AS x
  FROM targets t CROSS JOIN range(1, 29) k(i)
  LEFT JOIN daily h ON h.ws = t.ws AND h.d = t.d - CAST(k.i AS INTEGER)
),
med AS (SELECT d, ws, median(x) AS m FROM hist GROUP BY d, ws),
mad AS (SELECT h.d, h.ws, median(abs(h.x - m.m)) AS mad FROM hist h JOIN med m ON m.d = h.d AND m.ws = h.ws GROUP BY h.d, h.ws)
SELECT t.d AS usage_date, t.ws AS workspace_id, t.y AS daily_cost, m.m AS baseline_median, a.mad AS baseline_mad,
       CASE WHEN a.mad = 0 THEN NULL ELSE 0.6745 * (t.y - m.m) / a.mad END AS score,
       CASE WHEN a.mad = 0 THEN NULL ELSE 0.6745 * (t.y - m.m) / a.mad > 3.5 END AS anomaly
FROM targets t JOIN med m ON m.d = t.d AND m.ws = t.ws JOIN mad a ON a.d = t.d AND a.ws = t.ws
