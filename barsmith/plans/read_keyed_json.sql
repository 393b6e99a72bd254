-- Valid trades with canonical products, one per seq, as read back from their records.
SELECT DISTINCT t.seq, m.product_id, t.side, t.price, t.volume, t.trade_ts, t.exchange
FROM trade_events t JOIN symbol_map m ON t.product_id = m.symbol
WHERE t.product_id IS NOT NULL AND t.side IN ('buy', 'sell') AND t.price IS NOT NULL
  AND t.volume IS NOT NULL AND t.trade_ts IS NOT NULL AND t.exchange IS NOT NULL
