-- One row per trade message: its first failing validation rule, or NULL when valid.
SELECT DISTINCT t.seq,
    CASE WHEN t.product_id IS NULL OR t.side IS NULL OR t.price IS NULL OR t.volume IS NULL
              OR t.trade_ts IS NULL OR t.exchange IS NULL THEN 'missing_field'
         WHEN t.side NOT IN ('buy', 'sell') THEN 'invalid_side'
         WHEN m.symbol IS NULL THEN 'unknown_product' END AS reject_reason
FROM trade_events t LEFT JOIN symbol_map m ON t.product_id = m.symbol
