-- Valid trades of products with a tick-imbalance size, with that size.
WITH valid AS (
    SELECT t.seq, m.product_id, t.side, t.price, t.volume, t.trade_ts
    FROM (SELECT DISTINCT * FROM trade_events) t
    JOIN symbol_map m ON t.product_id = m.symbol
    WHERE t.product_id IS NOT NULL AND t.side IN ('buy', 'sell') AND t.price IS NOT NULL
      AND t.volume IS NOT NULL AND t.trade_ts IS NOT NULL AND t.exchange IS NOT NULL
),

SELECT v.seq, v.product_id, s.threshold FROM valid v JOIN bar_settings s ON s.product_id = v.product_id AND s.bar_type = 'tick imbalance'
