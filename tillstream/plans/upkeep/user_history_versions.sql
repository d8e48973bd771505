WITH openings AS (
    SELECT *, make_timestamp(epoch_us(arrived_at)) AS valid_from, json_array(user_level, birthday, gender) AS state
    FROM user_info QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq)
)
SELECT id, (row_number() OVER history)::INT AS version, user_level, birthday, gender, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM openings WINDOW history AS (PARTITION BY id ORDER BY seq)
