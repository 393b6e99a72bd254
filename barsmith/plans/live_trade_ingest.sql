-- Valid decoded live trades with canonical products; messages landed twice count twice.
WITH k AS (WITH msgs AS (
    SELECT seq, try_cast(payload AS JSON) AS j FROM feed_messages
    WHERE exchange = 'Kraken' AND page IS NULL
),
trades AS (
    SELECT seq, j FROM msgs
    WHERE json_valid(j::VARCHAR) AND j ->> '$.channel' = 'trade' AND json_type(j, '$.data') = 'ARRAY'
),
elements AS (
    SELECT seq, unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS pos, j FROM trades
),
fields AS (
    SELECT seq, pos, j -> ('$.data[' || pos || ']') AS e FROM elements
)
SELECT seq, pos::INTEGER AS pos,
    e ->> '$.symbol' AS product_id,
    e ->> '$.side' AS side,
    CASE WHEN regexp_full_match(e ->> '$.price', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(e ->> '$.price' AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(e ->> '$.qty', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(e ->> '$.qty' AS DOUBLE) END AS volume,
    try_cast(e ->> '$.timestamp' AS TIMESTAMPTZ) AS trade_ts,
    'Kraken' AS exchange
FROM fields),
c AS (WITH msgs AS (
    SELECT seq, try_cast(payload AS JSON) AS j FROM feed_messages
    WHERE exchange = 'Coinbase' AND page IS NULL
)
SELECT seq, 0 AS pos,
    j ->> '$.product_id' AS product_id,
    j ->> '$.side' AS side,
    CASE WHEN regexp_full_match(j ->> '$.price', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(j ->> '$.price' AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(j ->> '$.last_size', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(j ->> '$.last_size' AS DOUBLE) END AS volume,
    try_cast(j ->> '$.time' AS TIMESTAMPTZ) AS trade_ts,
    'Coinbase' AS exchange
FROM msgs
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j ->> '$.type' = 'ticker'),
decoded AS (SELECT * FROM k UNION ALL SELECT * FROM c)
SELECT d.seq, d.pos, m.product_id, d.side, d.price, d.volume, d.trade_ts, d.exchange
FROM decoded d JOIN symbol_map m ON m.symbol = d.product_id
WHERE d.product_id IS NOT NULL AND d.side IN ('buy', 'sell') AND d.price IS NOT NULL
  AND d.volume IS NOT NULL AND d.trade_ts IS NOT NULL
