WITH located AS (
    SELECT row_no, id, l3, nullif(l4, 'Sin dato') AS zone, radians(lat) AS north, radians(lon) AS east
    FROM listings
    WHERE l3 <> 'Sin dato' AND lat BETWEEN -4.3 AND 13.5 AND lon BETWEEN -79.1 AND -66.8
), pairs AS (
    SELECT own.row_no, other.zone AS suggested_zone, other.row_no AS neighbour_row_no,
        round(2 * 6371000 * asin(sqrt(
            sin((other.north - own.north) / 2) ** 2
            + cos(own.north) * cos(other.north) * sin((other.east - own.east) / 2) ** 2
        )))::INT AS distance_m
    FROM located AS own JOIN located AS other USING (l3)
    WHERE own.zone IS NULL AND other.zone IS NOT NULL
), nearest AS (
    SELECT DISTINCT ON (row_no) * FROM pairs WHERE distance_m <= 1000 ORDER BY distance_m, neighbour_row_no
)
SELECT row_no, id, l3, suggested_zone, neighbour_row_no, distance_m
FROM located LEFT JOIN nearest USING (row_no)
WHERE zone IS NULL
