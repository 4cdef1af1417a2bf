select customer_state, sum(gmv_brl::decimal(28, 2))::double as gmv_brl
from $geographic_category_demand
group by customer_state
order by 2 desc, customer_state
limit 12
