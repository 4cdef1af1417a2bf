select category, item_price_brl::double as item_price_brl, avg_review_score
from $scored_lines
where item_price_brl + score is not null
