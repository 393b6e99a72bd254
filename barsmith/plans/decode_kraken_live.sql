-- One raw trade row per element of a Kraken live trade message's data array.
WITH msgs AS (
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
FROM fields
