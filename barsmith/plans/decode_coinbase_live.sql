-- One raw trade row per Coinbase ticker message.
WITH msgs AS (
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
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j ->> '$.type' = 'ticker'
