WITH RECURSIVE trades AS (
    SELECT symbol, ts, seq, price
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, seq
                                       ORDER BY received_at DESC, price DESC, ts DESC, size DESC, venue DESC NULLS LAST) AS rn
          FROM exchange_trades
          WHERE price > 0 AND size > 0)
    WHERE rn = 1
), bars AS (
    SELECT symbol, make_timestamp(epoch_us(ts) - (epoch_us(ts) % CAST(3600000000 AS BIGINT))) AS ts,
           arg_max(price, seq) AS close
    FROM trades
    GROUP BY 1, 2
), moves AS (
    SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY symbol) AS n,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS move
    FROM bars
), smoothed(symbol, i, gain, loss) AS (
    SELECT symbol, i, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM moves WHERE i = 0
    UNION ALL
    SELECT m.symbol, m.i, (13 * s.gain + greatest(m.move, 0)) / 14, (13 * s.loss + greatest(-m.move, 0)) / 14
    FROM smoothed s JOIN moves m ON m.symbol = s.symbol AND m.i = s.i + 1
), strength AS (
    SELECT symbol, ts, CASE WHEN loss = 0 THEN 100.0 ELSE 100 - 100 / (1 + gain / loss) END AS rsi
    FROM smoothed JOIN moves USING (symbol, i)
    WHERE i >= 13 AND n >= 20
)
SELECT symbol, ts,
       CASE WHEN rsi > 80 THEN 'Strong Sell' WHEN rsi > 70 THEN 'Sell' WHEN rsi < 20 THEN 'Strong Buy' ELSE 'Buy' END AS type,
       'RSI' AS indicator, rsi AS value, CASE WHEN rsi > 80 OR rsi < 20 THEN 0.8 ELSE 0.6 END AS confidence
FROM strength
WHERE rsi > 70 OR rsi < 30
