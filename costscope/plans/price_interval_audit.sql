-- Overlapping pairs of price rows of one key, numbered by position.
WITH p AS MATERIALIZED (
  SELECT ROW_NUMBER() OVER () AS pos, account_id, cloud, sku_name, usage_unit, currency_code,
         price_start_time AS s, price_end_time AS e, pricing.effective_list."default" AS price
  FROM list_prices
),
pairs AS (
  SELECT a.*, b.pos AS b_pos, b.currency_code AS b_cur, b.s AS b_s, b.e AS b_e, b.price AS b_price
  FROM p a JOIN p b
    ON a.account_id = b.account_id AND a.cloud = b.cloud AND a.sku_name = b.sku_name AND a.usage_unit = b.usage_unit
   AND a.pos < b.pos
   AND a.s < COALESCE(b.e, TIMESTAMPTZ '9999-12-31 00:00:00+00')
   AND b.s < COALESCE(a.e, TIMESTAMPTZ '9999-12-31 00:00:00+00')
),
ordered AS (
  SELECT *, (s, e IS NULL, COALESCE(e, TIMESTAMPTZ '9999-12-31 00:00:00+00'), currency_code, price IS NULL, COALESCE(price, 0))
            <= (b_s, b_e IS NULL, COALESCE(b_e, TIMESTAMPTZ '9999-12-31 00:00:00+00'), b_cur, b_price IS NULL, COALESCE(b_price, 0)) AS a_first
  FROM pairs
)
SELECT account_id, cloud, sku_name, usage_unit,
       timezone('UTC', CASE WHEN a_first THEN s ELSE b_s END) AS first_start,
       timezone('UTC', CASE WHEN a_first THEN e ELSE b_e END) AS first_end,
       CASE WHEN a_first THEN currency_code ELSE b_cur END AS first_currency,
       CASE WHEN a_first THEN price ELSE b_price END AS first_unit_price,
       timezone('UTC', CASE WHEN a_first THEN b_s ELSE s END) AS second_start,
       timezone('UTC', CASE WHEN a_first THEN b_e ELSE e END) AS second_end,
       CASE WHEN a_first THEN b_cur ELSE currency_code END AS second_currency,
       CASE WHEN a_first THEN b_price ELSE price END AS second_unit_price,
       timezone('UTC', CASE WHEN s >= b_s THEN s ELSE b_s END) AS overlap_start,
       timezone('UTC', CASE WHEN e IS NULL THEN b_e WHEN b_e IS NULL THEN e WHEN e <= b_e THEN e ELSE b_e END) AS overlap_end
FROM ordered
