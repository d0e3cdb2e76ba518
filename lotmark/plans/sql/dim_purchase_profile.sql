-- Over: dim_assets
-- The distinct ways lots were bought; a marker stands for null in the key.
select md5(concat_ws('-', coalesce(category, marker), coalesce(purchase_channel, marker), coalesce(buy_currency, marker))) as profile_sk,
       category, purchase_channel, buy_currency, count(*) as lots
from dim_assets cross join (select '_dbt_utils_surrogate_key_null_' as marker) group by category, purchase_channel, buy_currency, marker
