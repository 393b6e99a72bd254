-- Per exchange: responses, history pages, heartbeats and wait time.
SELECT exchange, count(*)::BIGINT AS requests, count(page)::BIGINT AS pages,
    count(*) FILTER (WHERE (exchange = 'Kraken' AND try_cast(payload AS JSON) ->> '$.channel' = 'heartbeat')
                        OR (exchange = 'Coinbase' AND try_cast(payload AS JSON) ->> '$.type' = 'heartbeat'))::BIGINT
        AS heartbeats,
    sum(wait_seconds) AS total_wait_seconds,
    sum(wait_seconds) / count(*) AS mean_wait_seconds
FROM feed_messages GROUP BY exchange
