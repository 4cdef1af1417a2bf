-- Scores are scaled by 7! so that means of a few reviews are whole and halves stay exact.
select
    seller_id,
    round(sum(delivery_seconds) / (864 * count(delivery_seconds))) / 100 as avg_delivery_days,
    round(100 * sum(round(score * 5040)) / (5040 * count(score))) / 100 as avg_review_score,
    count(distinct order_id) as order_count
from $scored_lines
where delivery_seconds + score is not null
group by seller_id
having seller_id is not null and order_count >= 20
order by order_count desc, seller_id
