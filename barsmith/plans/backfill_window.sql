-- De-overlapped history trades inside [midnight(as_of) - 90 days, midnight(as_of)).
WITH pages AS (
    SELECT exchange, product_id, page, arg_min(payload, seq) AS payload
    FROM feed_messages WHERE page IS NOT NULL GROUP BY ALL
),
parsed AS (
    SELECT exchange, product_id, page, try_cast(payload AS JSON) AS j FROM pages
),
ok AS (
    SELECT exchange, product_id, page, j,
        j -> ('$.result."' || product_id || '"') AS trades,
        try_cast(j ->> '$.result.last' AS BIGINT) AS cursor
    FROM parsed
    WHERE j IS NOT NULL AND coalesce(json_array_length(j, '$.error'), 0) = 0
),
rows AS (
    SELECT exchange, product_id, page, cursor, trades,
        unnest(range(CAST(json_array_length(trades) AS BIGINT))) AS pos
    FROM ok WHERE json_type(trades) = 'ARRAY'
),
decoded AS (
    SELECT exchange, product_id, page, pos::INTEGER AS pos,
        CASE WHEN (trades -> ('$[' || pos || ']')) ->> '$[3]' = 'b' THEN 'buy' ELSE 'sell' END AS side,
        CASE WHEN regexp_full_match((trades -> ('$[' || pos || ']')) ->> '$[0]', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST((trades -> ('$[' || pos || ']')) ->> '$[0]' AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match((trades -> ('$[' || pos || ']')) ->> '$[1]', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST((trades -> ('$[' || pos || ']')) ->> '$[1]' AS DOUBLE) END AS volume,
        timezone('UTC', make_timestamp(CAST(trunc(CAST((trades -> ('$[' || pos || ']')) ->> '$[2]' AS DECIMAL(30, 9)) * 1000) AS BIGINT) * 1000)) AS trade_ts,
        cursor
    FROM rows
),
summary AS (
    SELECT exchange, product_id, page,
        arg_min({'side': side, 'price': price, 'volume': volume, 'trade_ts': trade_ts}, pos) AS first_trade,
        arg_max({'side': side, 'price': price, 'volume': volume, 'trade_ts': trade_ts}, pos) AS last_trade
    FROM decoded GROUP BY ALL
),
repeats AS (
    SELECT exchange, product_id, page FROM (
        SELECT *, lag(last_trade) OVER (PARTITION BY exchange, product_id ORDER BY page) AS prev_last
        FROM summary)
    WHERE prev_last IS NOT NULL AND first_trade IS NOT DISTINCT FROM prev_last
),
kept AS (
    SELECT d.* FROM decoded d
    WHERE NOT EXISTS (SELECT 1 FROM repeats r WHERE r.exchange = d.exchange AND r.product_id = d.product_id
                      AND r.page = d.page AND d.pos = 0)
)
SELECT * FROM kept
WHERE trade_ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00' AND trade_ts < TIMESTAMPTZ '2024-04-20 00:00:00+00'
