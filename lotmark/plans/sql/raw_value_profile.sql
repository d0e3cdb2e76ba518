-- Raw spellings of three columns and what staging makes of them.
with raw as (
    select 'buy_currency' as column_name, buy_currency as raw_value, upper(buy_currency) as staged_value, asset_id from assets_history
    union all
    select 'category', category, case when category is null then null else array_to_string(list_transform(
               range(1, length(category) + 1),
               lambda i: case when i = 1 or regexp_matches(substring(category, i - 1, 1), '[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]')
                         then upper(substring(category, i, 1)) else lower(substring(category, i, 1)) end), '') end, asset_id
    from assets_history
    union all
    select 'purchase_channel', purchase_channel, purchase_channel, asset_id from assets_history)
select column_name, raw_value, staged_value, count(*) as rows, count(distinct asset_id) as lots
from raw group by all
