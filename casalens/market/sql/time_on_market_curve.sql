WITH homes AS (SELECT *, ciudad AS label FROM ${clean_listings})
SELECT * RENAME (label AS ciudad) FROM ${survival_steps}
