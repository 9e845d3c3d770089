WITH homes AS (SELECT *, estado_precio AS label FROM ${city_rated_homes})
SELECT * RENAME (label AS estado_precio) FROM ${survival_steps}
