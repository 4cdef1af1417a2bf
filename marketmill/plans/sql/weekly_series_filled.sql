with weekly as $weekly_category_gmv,
calendar as (
    select category,
        unnest(generate_series(min(week_start), max(week_start), interval 7 days))::date
            as week_start
    from weekly
    group by category
)
select category, week_start, ifnull(weekly_gmv_brl, 0) as weekly_gmv_brl
from calendar left join weekly using (category, week_start)
