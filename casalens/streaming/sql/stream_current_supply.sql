SELECT coalesce(l3, 'Sin dato') AS ciudad, count(*) AS on_offer, avg(price / area / 1e6) AS mean_m2
FROM ${usable_updates}
WHERE end_date LIKE '9999%' AND update_id IN (SELECT update_id FROM ${latest_updates})
GROUP BY ALL
