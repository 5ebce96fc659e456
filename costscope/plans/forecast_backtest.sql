-- A separate least-squares fit for every past date, compared with what came after.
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
span AS (SELECT min(d) AS first, max(d) AS last FROM daily),
cal AS (SELECT CAST(first + CAST(i AS INTEGER) AS DATE) AS d FROM span, range(1000) r(i) WHERE first + CAST(i AS INTEGER) <= last),
dense AS (
  SELECT w.ws, c.d, COALESCE(y.y, 0) AS y, y.y IS NOT NULL AS billed
  FROM (SELECT DISTINCT ws FROM daily) w CROSS JOIN cal c LEFT JOIN daily y ON y.ws = w.ws AND y.d = c.d
),
fits AS (
  SELECT a.d AS as_of, x.ws, regr_slope(x.y, CAST(x.d - a.d + 27 AS DOUBLE)) AS b, regr_intercept(x.y, CAST(x.d - a.d + 27 AS DOUBLE)) AS a
  FROM cal a, span, dense x
  WHERE a.d >= first + 27 AND a.d <= last - 7 AND x.d BETWEEN a.d - 27 AND a.d
  GROUP BY 1, 2 HAVING bool_or(x.billed)
)
SELECT f.ws AS workspace_id, CAST(h AS INTEGER) AS horizon_days, count(*) AS forecasts, avg(t.y) AS mean_actual_cost,
       avg(f.a + f.b * (27 + h) - t.y) AS mean_error, avg(abs(f.a + f.b * (27 + h) - t.y)) AS mean_absolute_error,
       avg(abs(t.y - n.y)) AS naive_absolute_error
FROM fits f CROSS JOIN range(1, 8) r(h)
JOIN dense t ON t.ws = f.ws AND t.d = f.as_of + CAST(h AS INTEGER)
JOIN dense n ON n.ws = f.ws AND n.d = f.as_of + CAST(h AS INTEGER) - 7
GROUP BY 1, 2
