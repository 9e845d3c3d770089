WITH homes AS ${split_homes},
training AS (SELECT count(*) AS size, median(precio_millones) AS guess FROM homes WHERE subset = 'train'),
errors AS (
    SELECT precio_millones AS actual, precio_millones - (SELECT guess FROM training) AS miss
    FROM homes
    WHERE subset = 'test'
)
SELECT (SELECT size FROM training) AS n_train, count(*) AS n_test, (SELECT guess FROM training) AS prediction,
    1 - avg(miss * miss) / nullif(var_pop(actual), 0) AS r2, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss)) AS mae, avg(100 * abs(miss) / actual) AS mape
FROM errors
