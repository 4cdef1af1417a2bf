select translate(category, '/ ', '__') as category_key, count(*) as categories,
    12 * count(*) as row_count, min(last_week) + 7 as first_week
from (select category, max(week_start) as last_week from $holdout_split group by category)
group by category_key
