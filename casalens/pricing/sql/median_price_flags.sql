SELECT id, ciudad, precio_millones, precio_estimado, diferencia_pct, estado_precio FROM ${city_rated_homes}
