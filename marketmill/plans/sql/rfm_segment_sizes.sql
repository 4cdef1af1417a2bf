select segment, count(*) as customers,
    (100000 * customers // everybody + 5) // 10 / 100 as pct_of_customers
from (select segment, count(*) over () as everybody from $rfm_metrics)
group by segment, everybody
order by customers desc, segment
