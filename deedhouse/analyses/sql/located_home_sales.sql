FROM ${home_sales}
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND NOT (longitude = 0 AND latitude = 0)
