WITH valid AS (
    SELECT * FROM ticks WHERE price > 0 AND size > 0
), trades AS (
    SELECT symbol, ts, seq, price, size, venue
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, seq
                                       ORDER BY received_at DESC, price DESC, ts DESC, size DESC, venue DESC NULLS LAST) AS rn
          FROM valid)
    WHERE rn = 1
)
SELECT symbol, ts, seq, price, size, venue FROM trades
