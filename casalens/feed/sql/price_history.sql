WITH starts AS (
    SELECT id, price, currency, changed_at, row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY id) AS total
    FROM ${distinct_updates}
    WINDOW in_order AS (PARTITION BY id ORDER BY changed_at, update_id)
    QUALIFY place = 1 OR price IS DISTINCT FROM lag(price) OVER in_order
        OR currency IS DISTINCT FROM lag(currency) OVER in_order
)
SELECT id, (row_number() OVER periods)::INT AS version, price, currency, changed_at AS valid_from,
    lead(changed_at) OVER periods AS valid_to, coalesce(lead(place) OVER periods, total + 1) - place AS updates
FROM starts
WINDOW periods AS (PARTITION BY id ORDER BY place)
