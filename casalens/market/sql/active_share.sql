SELECT count(*) AS homes, count(*) FILTER (esta_activo) AS active, count(*) FILTER (dias_publicado >= 0) AS closed,
    count(*) FILTER (NOT esta_activo AND coalesce(dias_publicado, -1) < 0) AS undated,
    100 * avg(esta_activo::INT) AS active_pct
FROM ${clean_listings}
