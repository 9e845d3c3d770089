-- The four agreed centres, in standardised area, price per m², bedrooms and bathrooms.
SELECT grupo, centre::DOUBLE[] AS centre
FROM (VALUES (0, [-0.5, -0.5, 0, -0.5]), (1, [-0.5, 1, -1, -0.5]), (2, [0.5, 0.5, 0.5, 1]), (3, [2.5, -0.5, 1.5, 1.5]))
    AS agreed(grupo, centre)
