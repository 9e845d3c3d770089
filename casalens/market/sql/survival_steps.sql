-- The Kaplan-Meier share still listed per `label` of the relation `homes`.
WITH spells AS (
    SELECT label, esta_activo,
        CASE WHEN esta_activo THEN (SELECT greatest(max(start_date), max(end_date)) FROM homes) - start_date
            ELSE dias_publicado END::INT AS days
    FROM homes
), closings AS (
    SELECT label, days, count(*) AS closed FROM spells WHERE NOT esta_activo AND days >= 0 GROUP BY ALL
), risks AS (
    SELECT label, days,
        (SELECT count(*) FROM spells WHERE spells.label = closings.label AND spells.days >= closings.days) AS at_risk,
        closed
    FROM closings
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY label ORDER BY days) AS still_listed FROM risks
