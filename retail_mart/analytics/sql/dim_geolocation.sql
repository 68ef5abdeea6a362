WITH observed AS (
    SELECT repeat('0', 5 - length(geolocation_zip_code_prefix)) || geolocation_zip_code_prefix
               AS zip_code_prefix,
           geolocation_lat AS lat, geolocation_lng AS lng,
           coalesce(isfinite(lat + lng) AND lat BETWEEN -34 AND 6 AND lng BETWEEN -74 AND -32, false)
               AS plausible
    FROM raw_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL
)
SELECT zip_code_prefix, favg(lat) AS lat, favg(lng) AS lng, count(*) AS points,
       (SELECT count(*) FROM observed WHERE zip_code_prefix = p.zip_code_prefix AND NOT plausible)
           AS invalid_rows
FROM (SELECT DISTINCT * FROM observed WHERE plausible) p
GROUP BY zip_code_prefix
