-- Price history staged: 9-place price, run time as fetched_at.
select item_id, cast(price_usd as decimal(38,9)) as price_usd, "timestamp" as fetched_at
from prices_history
