-- Least-squares trend over a dense 28-day calendar per workspace, projected 7 days.
WITH daily AS (
  SELECT u.usage_date AS d, u.workspace_id AS ws, CAST(COALESCE(SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default"), 0) AS DOUBLE) AS y
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
  WHERE u.billing_origin_product = $product AND u.usage_date BETWEEN $as_of - 27 AND $as_of
  GROUP BY 1, 2
),
cal AS (SELECT CAST($as_of - 27 + CAST(i AS INTEGER) AS DATE) AS d, i AS t FROM range(28) r(i)),
dense AS (
  SELECT w.ws, c.t, COALESCE(y.y, 0) AS y
  FROM (SELECT DISTINCT ws FROM daily) w CROSS JOIN cal c
  LEFT JOIN daily y ON y.ws = w.ws AND y.d = c.d
),
fit AS (SELECT ws, regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM dense GROUP BY ws)
SELECT ws AS workspace_id, CAST($as_of + CAST(h AS INTEGER) AS DATE) AS forecast_date, b AS slope, a + b * (27 + h) AS forecast_cost
FROM fit CROSS JOIN range(1, 8) r(h)
