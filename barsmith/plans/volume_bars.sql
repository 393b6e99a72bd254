-- Complete volume bars: a trade belongs to every bar k from floor(lo/V) to floor(hi/V), where
-- hi is the product's running volume (exact decimal, scaled to integers for the division).
WITH valid AS (
    SELECT t.seq, m.product_id, t.side, t.price, t.volume, t.trade_ts
    FROM (SELECT DISTINCT * FROM trade_events) t
    JOIN symbol_map m ON t.product_id = m.symbol
    WHERE t.product_id IS NOT NULL AND t.side IN ('buy', 'sell') AND t.price IS NOT NULL
      AND t.volume IS NOT NULL AND t.trade_ts IS NOT NULL AND t.exchange IS NOT NULL
),
sized AS (
    SELECT v.*, s.threshold,
        CAST(CAST(CAST(s.threshold AS VARCHAR) AS DECIMAL(38, 8)) * 100000000 AS HUGEINT) AS size_units,
        CAST(CAST(CAST(v.volume AS VARCHAR) AS DECIMAL(38, 8)) * 100000000 AS HUGEINT) AS vol_units
    FROM valid v JOIN bar_settings s ON s.product_id = v.product_id AND s.bar_type = 'volume'
    WHERE v.volume > 0
),
running AS (
    SELECT *,
        sum(vol_units) OVER (PARTITION BY product_id ORDER BY trade_ts, seq ROWS UNBOUNDED PRECEDING) AS hi,
        sum(vol_units) OVER (PARTITION BY product_id) AS total
    FROM sized
),
spans AS (
    SELECT *, (hi - vol_units) // size_units AS k_lo, hi // size_units AS k_hi,
        total // size_units AS n_complete
    FROM running
),
members AS (
    SELECT spans.*, r.k AS bar_seq
    FROM spans, LATERAL (SELECT unnest(range(CAST(k_lo AS BIGINT), CAST(k_hi AS BIGINT) + 1)) AS k) r
    WHERE r.k < n_complete
)
SELECT product_id, bar_seq::BIGINT AS bar_seq, min(trade_ts) AS start_time, max(trade_ts) AS end_time,
    first(price ORDER BY trade_ts, seq) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY trade_ts, seq) AS close, any_value(threshold) AS volume
FROM members GROUP BY product_id, bar_seq
