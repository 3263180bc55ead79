-- The winning rate of each pair and date, and the range of its quotes.
WITH answers AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM rate_payloads),
entries AS (
    SELECT payload_id, fetched_at, source_currency, target_currency, start_date, end_date, entry.type AS kind,
        CASE WHEN regexp_full_match(entry.key, '\d{4}-\d\d-\d\d') THEN TRY_CAST(entry.key AS DATE) END AS rate_date,
        CASE WHEN json_type(entry.value, '/' || target_currency) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(entry.value, '/' || target_currency)::DOUBLE END AS exchange_rate
    FROM answers, json_each(doc, '$.rates') AS entry
    WHERE http_status = 200 AND json_type(doc, '$.rates') = 'OBJECT'
),
quotes AS (
    SELECT * FROM entries
    QUALIFY bool_and(rate_date IS NOT NULL AND exchange_rate IS NOT NULL) OVER (PARTITION BY payload_id)
),
candidates AS (
    SELECT rate_date, source_currency, target_currency, exchange_rate, fetched_at, payload_id AS position FROM quotes
    UNION ALL SELECT rate_date, source_currency, target_currency, exchange_rate, NULL, line_no FROM exchange_rates
    WHERE rate_date IS NOT NULL AND source_currency IS NOT NULL AND target_currency IS NOT NULL
        AND isfinite(exchange_rate)
)
SELECT source_currency, target_currency, rate_date,
    first(exchange_rate ORDER BY fetched_at DESC NULLS LAST, position DESC) AS exchange_rate,
    count(*) AS quote_count, min(exchange_rate) AS lowest_rate, max(exchange_rate) AS highest_rate
FROM candidates GROUP BY ALL
