-- One row per trade message: raw symbol and canonical product (NULL when unknown).
SELECT DISTINCT t.seq, t.product_id AS symbol, m.product_id
FROM trade_events t LEFT JOIN symbol_map m ON t.product_id = m.symbol
