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
), base AS (
    SELECT *, (high + low + close) / 3 AS tp,
           CASE WHEN i = 0 THEN high - low
                ELSE greatest(high - low, abs(high - prev_close), abs(low - prev_close)) END AS tr,
           CASE WHEN i = 0 THEN 0.0 ELSE greatest(close - prev_close, 0.0) END AS gain,
           CASE WHEN i = 0 THEN 0.0 ELSE greatest(prev_close - close, 0.0) END AS loss,
           high - lag(high) OVER (PARTITION BY symbol ORDER BY ts) AS up, lag(low) OVER (PARTITION BY symbol ORDER BY ts) - low AS down
    FROM pos
), moves AS (
    SELECT *, CASE WHEN up > down AND up > 0 THEN up ELSE 0.0 END AS pdm,
              CASE WHEN down > up AND down > 0 THEN down ELSE 0.0 END AS mdm
    FROM base
), seeded AS (
    SELECT *, avg(tr) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS tr_seed, avg(pdm) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS pdm_seed,
           avg(mdm) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS mdm_seed
    FROM moves
), rec1(symbol, i, e12, e26, e20, g, l, atr, s_tr, s_pdm, s_mdm) AS (
    SELECT symbol, i, CAST(close AS DOUBLE), CAST(close AS DOUBLE), CAST(close AS DOUBLE), CAST(gain AS DOUBLE),
           CAST(loss AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE)
    FROM seeded WHERE i = 0
    UNION ALL
    SELECT s.symbol, s.i,
           (2.0 / 13) * s.close + (1 - 2.0 / 13) * r.e12,
           (2.0 / 27) * s.close + (1 - 2.0 / 27) * r.e26,
           (2.0 / 21) * s.close + (1 - 2.0 / 21) * r.e20,
           (1.0 / 14) * s.gain + (1 - 1.0 / 14) * r.g,
           (1.0 / 14) * s.loss + (1 - 1.0 / 14) * r.l,
           CASE WHEN s.i < 13 THEN 0.0 WHEN s.i = 13 THEN s.tr_seed ELSE (13 * r.atr + s.tr) / 14 END,
           CASE WHEN s.i < 14 THEN 0.0 WHEN s.i = 14 THEN s.tr_seed ELSE (13 * r.s_tr + s.tr) / 14 END,
           CASE WHEN s.i < 14 THEN 0.0 WHEN s.i = 14 THEN s.pdm_seed ELSE (13 * r.s_pdm + s.pdm) / 14 END,
           CASE WHEN s.i < 14 THEN 0.0 WHEN s.i = 14 THEN s.mdm_seed ELSE (13 * r.s_mdm + s.mdm) / 14 END
    FROM rec1 r JOIN seeded s ON s.symbol = r.symbol AND s.i = r.i + 1
), stage1 AS (
    SELECT s.*, r.e12, r.e26, r.e20, r.g, r.l, r.atr, r.s_tr, r.s_pdm, r.s_mdm,
           r.e12 - r.e26 AS line,
           CASE WHEN r.s_tr <> 0 THEN 100 * r.s_pdm / r.s_tr END AS di_plus,
           CASE WHEN r.s_tr <> 0 THEN 100 * r.s_mdm / r.s_tr END AS di_minus
    FROM seeded s JOIN rec1 r USING (symbol, i)
), dxs AS (
    SELECT *, CASE WHEN i >= 14 THEN
                CASE WHEN coalesce(di_plus + di_minus, 0) = 0 THEN 0.0
                     ELSE 100 * abs(di_plus - di_minus) / (di_plus + di_minus) END END AS dx
    FROM stage1
), dxs2 AS (
    SELECT *, avg(dx) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS dx_seed,
           max(CASE WHEN i >= 14 AND dx IS NULL THEN 1 ELSE 0 END)
               OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dx_gap,
           avg(tp) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS tp_mean
    FROM dxs
), rec2(symbol, i, sig, adx) AS (
    SELECT symbol, i, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM dxs2 WHERE i = 0
    UNION ALL
    SELECT s.symbol, s.i,
           CASE WHEN s.i < 25 THEN 0.0 WHEN s.i = 25 THEN s.line ELSE 0.2 * s.line + 0.8 * r.sig END,
           CASE WHEN s.i < 27 THEN 0.0 WHEN s.i = 27 THEN s.dx_seed ELSE (13 * r.adx + s.dx) / 14 END
    FROM rec2 r JOIN dxs2 s ON s.symbol = r.symbol AND s.i = r.i + 1
), mad AS (
    SELECT p.symbol, p.i, avg(abs(q.tp - p.tp_mean)) AS mad
    FROM dxs2 p JOIN dxs2 q ON q.symbol = p.symbol AND q.i BETWEEN p.i - 19 AND p.i
    GROUP BY p.symbol, p.i
), flows AS (
    SELECT d.*, r.sig, r.adx AS adx_raw, m.mad,
           CASE WHEN d.tp > lag(d.tp) OVER (PARTITION BY symbol ORDER BY ts) THEN d.tp * d.volume ELSE 0 END AS pf,
           CASE WHEN d.tp < lag(d.tp) OVER (PARTITION BY symbol ORDER BY ts) THEN d.tp * d.volume ELSE 0 END AS nf
    FROM dxs2 d JOIN rec2 r USING (symbol, i) JOIN mad m USING (symbol, i)
), raw_ind AS (
    SELECT symbol, ts, i, n, open, high, low, close, volume, prev_close,
           CASE WHEN i >= 19 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
           CASE WHEN i >= 49 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
           CASE WHEN i >= 19 THEN e20 END AS ema_20,
           CASE WHEN i >= 33 THEN line - sig END AS macd_hist,
           CASE WHEN i >= 33 THEN sig END AS macd_signal,
           CASE WHEN i >= 25 THEN line END AS macd_line,
           CASE WHEN i >= 13 THEN CASE WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END END AS rsi,
           CASE WHEN i >= 13 AND max(high) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) <> min(low) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                THEN 100 * (close - min(low) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) / (max(high) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) - min(low) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) END AS stoch_k,
           CASE WHEN i >= 13 AND max(high) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) <> min(low) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                THEN -100 * (max(high) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) - close) / (max(high) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) - min(low) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) END AS williams_r,
           atr,
           CASE WHEN i >= 19 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) + 2 * stddev_pop(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS bb_upper,
           CASE WHEN i >= 19 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) - 2 * stddev_pop(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS bb_lower,
           CASE WHEN i >= 19 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS bb_middle,
           CAST(sum(CASE WHEN close < prev_close THEN -volume ELSE volume END)
                OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS obv,
           CASE WHEN i < 13 OR sum(pf) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) + sum(nf) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 0 THEN NULL
                WHEN sum(nf) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 0 THEN 100.0
                ELSE 100 * sum(pf) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) / (sum(pf) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) + sum(nf) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) END AS mfi,
           CASE WHEN i >= 13 AND sum(volume) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) <> 0
                THEN sum(tp * volume) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) / sum(volume) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS vwap,
           CASE WHEN i >= 27 AND dx_gap = 1 THEN NULL ELSE adx_raw END AS adx,
           CASE WHEN i >= 19 AND mad <> 0 THEN (tp - tp_mean) / (0.015 * mad) END AS cci,
           CASE WHEN i >= 12 THEN 100 * (close - lag(close, 12) OVER (PARTITION BY symbol ORDER BY ts)) / lag(close, 12) OVER (PARTITION BY symbol ORDER BY ts) END AS roc
    FROM flows
)
SELECT symbol, ts, adx FROM raw_ind
