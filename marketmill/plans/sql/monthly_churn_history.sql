with visits as (
    select *, day - lag(day) over (partition by person order by day) as gap
    from (select distinct person, day, month from $purchases)
),
months as (
    select unnest(generate_series(min(month), max(month), interval 1 month))::date as month_start,
        max(day) as today
    from visits
),
standings as (
    select month_start,
        min(month) = month_start as is_new,
        least(last_day(month_start), today) - max(day) >= 90 as is_churned,
        bool_or(month = month_start and gap >= 90) as is_back
    from months join visits on month <= month_start
    group by month_start, today, person
)
select month_start,
    count(*) as known_customers,
    count(*) filter (is_new) as new_customers,
    count(*) filter (is_churned) as churned_customers,
    count(*) filter (is_back) as reactivated_customers
from standings
group by month_start
