select review_id, order_id, review_score,
    ifnull(review_comment_title, '') as review_comment_title,
    ifnull(review_comment_message, '') as review_comment_message,
    case when strftime(try_cast(columns('_date|_timestamp') as timestamp), '%c')
            = columns('_date|_timestamp')
        then try_cast(columns('_date|_timestamp') as timestamp) end
from (select distinct * from raw_order_reviews)
