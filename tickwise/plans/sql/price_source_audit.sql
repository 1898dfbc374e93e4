WITH cleaned AS (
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
), five_cleaned AS (
    SELECT upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol,
           Datetime, Open, High, Low, Close, Volume, received_at
    FROM intraday_bars
), five_valid AS (
    SELECT * FROM five_cleaned
    WHERE Datetime IS NOT NULL AND symbol <> '' AND Open > 0 AND High > 0 AND Low > 0 AND Close > 0
      AND Low <= least(Open, Close) AND High >= greatest(Open, Close) AND Volume >= 0
), five AS (
    SELECT symbol, Datetime AS ts, Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, Datetime
                                       ORDER BY received_at DESC, Close DESC, High DESC, Low DESC,
                                                Open DESC, Volume DESC) AS rn
          FROM five_valid)
    WHERE rn = 1
), rolled AS (
    SELECT symbol, make_timestamp(epoch_us(ts) - epoch_us(ts) % 86400000000) AS ts, arg_max(close, ts) AS intraday_close FROM five GROUP BY ALL
), tape AS (
    SELECT upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol, seq, ts, price, size, venue, received_at
    FROM exchange_trades WHERE price > 0 AND size > 0
), trades AS (
    SELECT symbol, seq, price, make_timestamp(epoch_us(ts) - epoch_us(ts) % 86400000000) AS ts
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, seq
                                       ORDER BY received_at DESC, price DESC, ts DESC, size DESC, venue DESC NULLS LAST) AS rn
          FROM tape)
    WHERE rn = 1 AND epoch_us(ts) % 86400000000 BETWEEN 52200000000 AND 75599999999
), traded AS (
    SELECT t.symbol, t.ts, arg_max(t.price, t.seq) AS trade_close, count(*) AS n_trades,
           count(CASE WHEN t.price < b.low OR t.price > b.high THEN 1 END) AS n_outside
    FROM trades t LEFT JOIN bars b ON b.symbol = t.symbol AND b.ts = t.ts
    GROUP BY t.symbol, t.ts
), days AS (
    SELECT symbol, ts FROM traded UNION SELECT symbol, ts FROM rolled
)
SELECT symbol, ts, b.close AS daily_close, intraday_close, trade_close,
       CASE WHEN (b.close IS NOT NULL)::INT + (intraday_close IS NOT NULL)::INT + (trade_close IS NOT NULL)::INT > 1
            THEN 100 * (greatest(b.close, intraday_close, trade_close) - least(b.close, intraday_close, trade_close))
                 / least(b.close, intraday_close, trade_close) END AS gap_pct,
       coalesce(n_trades, 0) AS n_trades, CASE WHEN b.close IS NOT NULL THEN coalesce(n_outside, 0) END AS n_outside
FROM days LEFT JOIN bars b USING (symbol, ts) LEFT JOIN rolled USING (symbol, ts) LEFT JOIN traded USING (symbol, ts)
