with places as (
    select geolocation_zip_code_prefix as prefix,
        radians(median(geolocation_lat)) as lat,
        radians(median(geolocation_lng)) as lng
    from $dedupe_rows
    where abs(geolocation_lat) <= 90 and abs(geolocation_lng) <= 180
    group by prefix
),
points as (
    select prefix, [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)] as point from places
),
origins as (
    select seller_id, point as origin
    from (select seller_id, min(seller_zip_code_prefix) as prefix from raw_sellers group by 1)
    join points using (prefix)
),
destinations as (
    select customer_id, point as destination
    from (select customer_id, min(customer_zip_code_prefix) as prefix from raw_customers group by 1)
    join points using (prefix)
)
select
    250 * floor(2 * 6371 * asin(list_distance(origin, destination) / 2) / 250)::bigint as band_km,
    count(*) as item_rows,
    avg(freight_value_brl) as avg_freight_brl,
    avg(delivery_days) as avg_delivery_days,
    avg(score) as avg_review_score
from $scored_lines
left join origins using (seller_id)
left join destinations using (customer_id)
where seller_id is not null
group by band_km
