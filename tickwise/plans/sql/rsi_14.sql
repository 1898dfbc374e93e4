WITH RECURSIVE cleaned AS (
    SELECT upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol,
           Date, Open, High, Low, Close, Volume, Dividends, Stock_Splits, received_at
    FROM daily_bars
), valid AS (
    SELECT * FROM cleaned
    WHERE Date IS NOT NULL AND symbol <> '' AND Open > 0 AND High > 0 AND Low > 0 AND Close > 0
      AND Low <= least(Open, Close) AND High >= greatest(Open, Close) AND Volume >= 0
), bars AS (
    SELECT symbol, CAST(Date AS TIMESTAMP) AS ts, Open AS open, High AS high, Low AS low,
           Close AS close, Volume AS volume, Dividends AS dividends, Stock_Splits AS stock_splits
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, Date
                                       ORDER BY received_at DESC, Close DESC, High DESC, Low DESC,
                                                Open DESC, Volume DESC) AS rn
          FROM valid)
    WHERE rn = 1
), pos AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY symbol) AS n,
           lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close
    FROM bars
)
, moves AS (
    SELECT *, CASE WHEN i = 0 THEN 0.0 ELSE greatest(close - prev_close, 0.0) END AS gain,
              CASE WHEN i = 0 THEN 0.0 ELSE greatest(prev_close - close, 0.0) END AS loss
    FROM pos
), avgs(symbol, i, g, l) AS (
    SELECT symbol, i, gain, loss FROM moves WHERE i = 0
    UNION ALL
    SELECT m.symbol, m.i, (1.0 / 14) * m.gain + (1 - 1.0 / 14) * avgs.g,
           (1.0 / 14) * m.loss + (1 - 1.0 / 14) * avgs.l
    FROM avgs JOIN moves m ON m.symbol = avgs.symbol AND m.i = avgs.i + 1
)
SELECT m.symbol, m.ts,
       CASE WHEN m.i < 13 THEN NULL WHEN avgs.l = 0 THEN 100.0 ELSE 100 - 100 / (1 + avgs.g / avgs.l) END AS rsi
FROM moves m JOIN avgs USING (symbol, i)
