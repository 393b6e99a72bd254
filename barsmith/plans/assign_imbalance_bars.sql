-- Tick-imbalance bar of every trade of a closed bar (running-sum level recipe).
WITH valid AS (
    SELECT t.seq, m.product_id, t.side, t.price, t.volume, t.trade_ts
    FROM (SELECT DISTINCT * FROM trade_events) t
    JOIN symbol_map m ON t.product_id = m.symbol
    WHERE t.product_id IS NOT NULL AND t.side IN ('buy', 'sell') AND t.price IS NOT NULL
      AND t.volume IS NOT NULL AND t.trade_ts IS NOT NULL AND t.exchange IS NOT NULL
),
sized AS (
    SELECT v.*, greatest(1, ceil(s.threshold))::BIGINT AS tt
    FROM valid v JOIN bar_settings s ON s.product_id = v.product_id AND s.bar_type = 'tick imbalance'
),
running AS (
    SELECT *, sum(CASE WHEN side = 'buy' THEN 1 ELSE -1 END) OVER (
        PARTITION BY product_id ORDER BY trade_ts, seq ROWS UNBOUNDED PRECEDING) AS s
    FROM sized
),
levels AS (
    SELECT *, CASE WHEN s % tt = 0 THEN s END AS lvl FROM running
),
prev AS (
    SELECT *, coalesce(last_value(lvl IGNORE NULLS) OVER (
        PARTITION BY product_id ORDER BY trade_ts, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_lvl
    FROM levels
),
closes AS (
    SELECT *, CASE WHEN lvl IS NOT NULL AND lvl <> prev_lvl THEN 1 ELSE 0 END AS is_close FROM prev
),
numbered AS (
    SELECT *,
        coalesce(sum(is_close) OVER (PARTITION BY product_id ORDER BY trade_ts, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS bar_seq,
        sum(is_close) OVER (PARTITION BY product_id) AS total,
        lag(trade_ts) OVER (PARTITION BY product_id ORDER BY trade_ts, seq) AS prev_ts
    FROM closes
),
assigned AS (SELECT * FROM numbered WHERE bar_seq < total)
SELECT seq, product_id, bar_seq FROM assigned
