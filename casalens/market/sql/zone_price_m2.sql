SELECT zona, avisos, m2, row_number() OVER (ORDER BY m2, zona)::INT AS position
FROM ${zone_medians}
WHERE ciudad = 'Bogotá D.C'
