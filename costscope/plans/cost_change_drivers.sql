-- Each cost line's month beside the month before, by a full join of the monthly totals.
WITH monthly AS (
  SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS m, u.account_id AS a, u.workspace_id AS w, u.cloud AS cl,
         u.sku_name AS s, u.usage_unit AS un, lp.currency_code AS cu, SUM(u.usage_quantity) AS q, SUM(CAST(u.usage_quantity AS DECIMAL(38,6)) * lp.pricing.effective_list."default") AS c
    FROM billing_usage u
  JOIN list_prices lp
    ON lp.account_id = u.account_id AND lp.cloud = u.cloud
   AND lp.sku_name = u.sku_name AND lp.usage_unit = u.usage_unit
   AND lp.price_start_time <= u.usage_start_time
   AND (lp.price_end_time IS NULL OR u.usage_start_time < lp.price_end_time)
   WHERE u.billing_origin_product = $product AND lp.pricing.effective_list."default" IS NOT NULL AND u.usage_quantity IS NOT NULL
   GROUP BY ALL
),
later AS (SELECT * REPLACE (CAST(m + INTERVAL 1 MONTH AS DATE) AS m) FROM monthly),
paired AS (
  SELECT COALESCE(x.m, y.m) AS m, COALESCE(x.a, y.a) AS a, COALESCE(x.w, y.w) AS w, COALESCE(x.cl, y.cl) AS cl,
         COALESCE(x.s, y.s) AS s, COALESCE(x.un, y.un) AS un, COALESCE(x.cu, y.cu) AS cu,
         COALESCE(x.q, 0) AS q, COALESCE(x.c, 0) AS c, COALESCE(y.q, 0) AS q0, COALESCE(y.c, 0) AS c0
    FROM monthly x FULL JOIN later y
      ON x.m = y.m AND x.a = y.a AND x.w = y.w AND x.cl = y.cl AND x.s = y.s AND x.un = y.un AND x.cu = y.cu
),
rated AS (
  SELECT *, q > 0 AND q0 > 0 AS goes_on, CAST(c0 AS DOUBLE) / NULLIF(CAST(q0 AS DOUBLE), 0) AS rate FROM paired
   WHERE m > (SELECT min(m) FROM monthly) AND m <= (SELECT max(m) FROM monthly)
)
SELECT m AS usage_month, a AS account_id, w AS workspace_id, cl AS cloud, s AS sku_name, un AS usage_unit, cu AS currency_code,
       c0 AS prior_cost, c AS list_cost,
       round(CASE WHEN goes_on THEN CAST(q - q0 AS DOUBLE) * rate ELSE 0 END, 6) AS quantity_effect,
       round(CASE WHEN goes_on THEN CAST(c AS DOUBLE) - CAST(q AS DOUBLE) * rate ELSE 0 END, 6) AS price_effect,
       round(CASE WHEN goes_on THEN 0 ELSE CAST(c - c0 AS DOUBLE) END, 6) AS start_stop_effect
  FROM rated
