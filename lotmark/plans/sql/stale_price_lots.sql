-- Over: dim_assets, latest_price
-- Lots whose latest price is more than seven days older than the newest quote.
select asset_id, item_id, price_fetched_at, cast(floor(epoch(newest - price_fetched_at) / 86400) as bigint) as age_days
from dim_assets join latest_price using (item_id), (select max("timestamp") as newest from prices_history)
where price_fetched_at < newest - interval 7 day
