SELECT id, z_area, z_precio_m2, z_bedrooms, z_bathrooms FROM ${scaled_homes}
