SELECT id, row_number() OVER (ORDER BY md5(id || '42'), row_no)::INT AS position, ciudad, area, precio_millones
FROM ${clean_listings}
QUALIFY position <= 4000
