-- The figures of the cleaning audit, without its wording.
WITH fates AS ${export_fates}
SELECT number::INT AS step,
    CASE
        WHEN number = 0 THEN '—'
        WHEN number = 6 THEN 'Poner en nulo'
        WHEN number IN (7, 10) THEN 'Eliminar'
        WHEN number IN (11, 12) THEN 'Deduplicar'
        ELSE 'Filtrar'
    END AS decision,
    (SELECT count(*) FROM fates WHERE fates.step IS NULL OR fates.step > number) AS rows_left,
    (SELECT count(*) FROM fates WHERE fates.step = number) AS removed
FROM range(14) AS steps(number)
