select
    order_month,
    row_number() over (partition by order_month order by mom_growth_pct desc, category)
        as growth_rank,
    category, gmv_brl, mom_growth_pct
from $category_gmv_by_month
where mom_growth_pct is not null
qualify growth_rank <= 3
