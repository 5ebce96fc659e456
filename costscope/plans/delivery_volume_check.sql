-- Daily row counts per feed and account over a full calendar, beside four earlier weeks.
WITH delivered AS (
  SELECT 'billing_usage' AS feed, account_id, ingestion_date AS d FROM billing_usage
  UNION ALL
  SELECT 'assistant_events', account_id, event_date FROM assistant_events
),
counted AS (SELECT feed, account_id, d, COUNT(*) AS n FROM delivered GROUP BY ALL),
span AS (
  SELECT feed, account_id, min(d) AS first, (SELECT max(d) FROM delivered x WHERE x.feed = c.feed) AS last FROM counted c GROUP BY ALL
),
days AS (SELECT feed, account_id, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
dense AS (SELECT days.*, COALESCE(n, 0) AS n FROM days LEFT JOIN counted USING (feed, account_id, d)),
expected AS (
  SELECT a.feed, a.account_id, a.d, a.n, CASE WHEN a.d - a.first >= 28 THEN median(b.n) END AS e
    FROM dense a LEFT JOIN dense b
      ON b.feed = a.feed AND b.account_id = a.account_id AND a.d - b.d IN (7, 14, 21, 28)
   GROUP BY a.feed, a.account_id, a.d, a.n, a.first
)
SELECT feed, account_id, d AS delivery_date, n AS records, CAST(e AS DOUBLE) AS expected_records,
       CASE WHEN e IS NULL THEN 'No history' WHEN n = 0 AND e > 0 THEN 'Missing' WHEN n > 0 AND n < e / 2 THEN 'Low'
            WHEN n > 0 AND n > 2 * e THEN 'High' ELSE 'Normal' END AS status
  FROM expected
