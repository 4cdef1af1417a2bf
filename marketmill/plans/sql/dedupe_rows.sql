select distinct * from raw_geolocation
