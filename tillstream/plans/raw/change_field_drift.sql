WITH counted AS (
    SELECT lower(tbl) AS table_name, count(*) OVER (PARTITION BY table_name) AS messages, image,
        make_timestamp(epoch_us(arrived_at)) AS arrived
    FROM images WHERE feed = 'object' AND is_filled
),
fields AS (
    SELECT *, json_type(image, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(json_keys(image)) AS field FROM counted)
)
SELECT table_name, field, count(*) AS present, messages - count(*) AS absent,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind = 'VARCHAR') AS string_values,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    min(arrived) AS first_seen, max(arrived) AS last_seen
FROM fields GROUP BY table_name, field, messages
