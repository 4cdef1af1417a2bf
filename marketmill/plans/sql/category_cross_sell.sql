with lines as (
    select distinct person, order_id, category, day
    from $order_lines
    where person is not null and order_id is not null and product_id is not null and day is not null
), sizes as (
    select category, count(distinct person) as buyers from lines group by all
), pairs as (
    select a.category, b.category as other_category,
        count(distinct person) as both_buyers,
        count(distinct person) filter (a.order_id = b.order_id) as same_order_buyers,
        count(distinct person) filter (b.day > a.day) as later_buyers
    from lines a join lines b using (person)
    where a.category <> b.category
    group by all
)
select pairs.category, other_category, own.buyers, both_buyers, same_order_buyers, later_buyers,
    both_buyers * (select count(distinct person) from lines) / (own.buyers * other.buyers) as lift
from pairs
join sizes own on own.category = pairs.category
join sizes other on other.category = other_category
