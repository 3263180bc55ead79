-- The outcome of every request to the rate service.
WITH answers AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM rate_payloads),
entries AS (
    SELECT payload_id, fetched_at, source_currency, target_currency, start_date, end_date, entry.type AS kind,
        CASE WHEN regexp_full_match(entry.key, '\d{4}-\d\d-\d\d') THEN TRY_CAST(entry.key AS DATE) END AS rate_date,
        CASE WHEN json_type(entry.value, '/' || target_currency) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(entry.value, '/' || target_currency)::DOUBLE END AS exchange_rate
    FROM answers, json_each(doc, '$.rates') AS entry
    WHERE http_status = 200 AND json_type(doc, '$.rates') = 'OBJECT'
),
summary AS (
    SELECT payload_id, bool_and(rate_date IS NOT NULL AND kind = 'OBJECT') AS well_formed,
        bool_and(exchange_rate IS NOT NULL) AS complete, count(*) AS day_count, min(rate_date) AS first_day,
        max(rate_date) AS last_day, count(*) FILTER (rate_date < start_date OR rate_date > end_date) AS outside_days
    FROM entries GROUP BY payload_id
),
outcomes AS (
    SELECT payload_id, CASE WHEN http_status = 404 THEN 'not_found'
        WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(json_extract(doc, '$.rates')::VARCHAR, 'null') IN ('null', '{}') THEN 'no_rates'
        WHEN well_formed IS NOT TRUE THEN 'malformed'
        WHEN NOT complete THEN 'missing_target' ELSE 'ok' END AS outcome
    FROM answers LEFT JOIN summary USING (payload_id)
)
SELECT outcomes.*, day_count, first_day, last_day, outside_days
FROM outcomes LEFT JOIN summary ON outcomes.payload_id = summary.payload_id AND outcome = 'ok'
