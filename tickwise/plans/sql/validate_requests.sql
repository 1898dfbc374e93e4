WITH daily_valid AS (
    SELECT upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol, Date, Close, received_at,
           High, Low, Open, Volume
    FROM daily_bars
    WHERE Date IS NOT NULL AND Open > 0 AND High > 0 AND Low > 0 AND Close > 0
      AND Low <= least(Open, Close) AND High >= greatest(Open, Close) AND Volume >= 0
), daily AS (
    SELECT DISTINCT symbol, CAST(Date AS TIMESTAMP) AS ts FROM daily_valid WHERE symbol <> ''
), five_valid AS (
    SELECT upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol, Datetime
    FROM intraday_bars
    WHERE Datetime IS NOT NULL AND Open > 0 AND High > 0 AND Low > 0 AND Close > 0
      AND Low <= least(Open, Close) AND High >= greatest(Open, Close) AND Volume >= 0
), five AS (
    SELECT DISTINCT symbol, Datetime AS ts FROM five_valid WHERE symbol <> ''
), rolled AS (
    SELECT DISTINCT f.symbol, i.interval,
           make_timestamp(epoch_us(f.ts) - (epoch_us(f.ts) % (CAST(i.secs AS BIGINT) * 1000000))) AS ts
    FROM five f, (VALUES ('15m', 900), ('30m', 1800), ('1h', 3600)) AS i(interval, secs)
), src AS (
    SELECT symbol, '1d' AS interval, CAST(ts AS TIMESTAMPTZ) AS ts FROM daily
    UNION ALL SELECT symbol, '5m', CAST(ts AS TIMESTAMPTZ) FROM five
    UNION ALL SELECT symbol, interval, CAST(ts AS TIMESTAMPTZ) FROM rolled
), last AS (
    SELECT symbol, interval, max(ts) AS last_ts FROM src GROUP BY symbol, interval
), months AS (
    SELECT * FROM (VALUES ('1mo', 1), ('3mo', 3), ('6mo', 6), ('1y', 12), ('2y', 24), ('5y', 60)) AS t(period, m)
), req AS (
    SELECT request_id, upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol, period, interval
    FROM watch_requests
)
SELECT r.request_id, r.symbol, count(s.ts) AS n_bars,
       CASE WHEN count(s.ts) = 0 THEN 'No data available' ELSE 'Success' END AS status
FROM req r
LEFT JOIN months m ON m.period = r.period
LEFT JOIN last l ON l.symbol = r.symbol AND l.interval = r.interval
LEFT JOIN src s ON s.symbol = r.symbol AND s.interval = r.interval AND s.ts >= l.last_ts - to_months(m.m)
GROUP BY r.request_id, r.symbol
