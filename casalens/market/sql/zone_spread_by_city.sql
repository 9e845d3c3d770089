SELECT ciudad, count(*) AS zones, first(zona ORDER BY m2 DESC, zona) AS dearest_zone, max(m2) AS dearest_m2,
    first(zona ORDER BY m2, zona) AS cheapest_zone, min(m2) AS cheapest_m2, max(m2) / min(m2) AS ratio
FROM ${zone_medians}
GROUP BY ciudad
HAVING count(*) >= 2
