-- Time bars over fixed UTC windows [k*L, (k+1)*L) seconds after the epoch.
WITH valid AS (
    SELECT t.seq, m.product_id, t.side, t.price, t.volume, t.trade_ts
    FROM (SELECT DISTINCT * FROM trade_events) t
    JOIN symbol_map m ON t.product_id = m.symbol
    WHERE t.product_id IS NOT NULL AND t.side IN ('buy', 'sell') AND t.price IS NOT NULL
      AND t.volume IS NOT NULL AND t.trade_ts IS NOT NULL AND t.exchange IS NOT NULL
),
sized AS (
    SELECT v.*, CAST(s.threshold * 1000000 AS BIGINT) AS w
    FROM valid v JOIN bar_settings s ON s.product_id = v.product_id AND s.bar_type = 'time'
),
keyed AS (
    SELECT *, (epoch_us(trade_ts) - (((epoch_us(trade_ts) % w) + w) % w)) // w AS k FROM sized
)
SELECT product_id,
    timezone('UTC', make_timestamp(k * w)) AS window_start,
    timezone('UTC', make_timestamp((k + 1) * w)) AS window_end,
    first(price ORDER BY trade_ts, seq) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY trade_ts, seq) AS close,
    round_even(sum(CAST(CAST(volume AS VARCHAR) AS DECIMAL(38, 8))), 4)::DOUBLE AS volume,
    round_even(sum(CAST(CAST(volume AS VARCHAR) AS DECIMAL(38, 8))
        * CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 8))), 4)::DOUBLE AS cumulative_trade_amount,
    count(*)::BIGINT AS ticks,
    sum(CASE WHEN side = 'buy' THEN 1 ELSE -1 END)::BIGINT AS tick_imbalance
FROM keyed GROUP BY product_id, k, w
