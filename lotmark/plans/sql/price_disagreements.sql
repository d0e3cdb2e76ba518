-- (item, run) pairs with at least two distinct non-null prices.
select item_id, "timestamp" as fetched_at, count(distinct price_usd) as distinct_prices,
       min(price_usd) as low_price, max(price_usd) as high_price, count(*) as rows
from prices_history
group by item_id, "timestamp"
having count(distinct price_usd) >= 2
