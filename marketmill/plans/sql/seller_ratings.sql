select seller_id, count(distinct order_id) as scored_orders, avg(score) as avg_review_score
from $scored_lines
where seller_id is not null and score is not null
group by seller_id
