with sold as (
    select month, category, product_id, count(*) as n,
        (100 * sum(item_price_brl))::hugeint as price,
        (100 * sum(freight_value_brl))::hugeint as freight
    from $order_lines
    where day is not null and item_gmv_brl is not null
    group by all
), products as (
    select ifnull(b.month, a.month + interval 1 month)::date as later,
        ifnull(b.category, a.category) as category,
        b.price + b.freight as new_gmv, a.price + a.freight as old_gmv,
        b.price - sign(a.price) * ((2 * abs(a.price) * b.n + a.n) // (2 * a.n)) as by_price,
        b.freight - sign(a.freight) * ((2 * abs(a.freight) * b.n + a.n) // (2 * a.n)) as by_freight
    from sold a
    full join sold b on b.month = a.month + interval 1 month and a.category = b.category
        and a.product_id is not distinct from b.product_id
), cents as (
    select left(later::varchar, 7) as order_month, category,
        sum(ifnull(new_gmv, 0) - ifnull(old_gmv, 0)) as change_brl,
        sum(by_price) as price_brl,
        sum(by_freight) as freight_brl,
        sum(new_gmv - old_gmv - by_price - by_freight) as volume_brl,
        sum(new_gmv) filter (old_gmv is null) as gained_brl,
        -sum(old_gmv) filter (new_gmv is null) as lost_brl
    from products
    where later > (select min(month) from sold) and later <= (select max(month) from sold)
    group by all
)
select order_month, category,
    (ifnull(columns('.*_brl'), 0)::decimal(20, 0) * 0.01)::decimal(18, 2) as "\0"
from cents
