SELECT coalesce(city, 'Sin dato') AS ciudad, count(*) AS advertisements,
    count(*) FILTER (prices[-1] < prices[1]) AS lowered, count(*) FILTER (prices[-1] > prices[1]) AS raised,
    median(100 * (1 - prices[-1] / prices[1])) FILTER (prices[-1] < prices[1]) AS median_cut_pct
FROM (
    SELECT last(l3 ORDER BY changed_at, update_id) AS city, list(price ORDER BY changed_at, update_id) AS prices
    FROM ${usable_updates}
    GROUP BY id
)
GROUP BY ALL
