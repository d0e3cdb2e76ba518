-- Lot history staged: 9-place price, upper-case currency, title-case category.
select asset_id, item_id, buy_date,
       cast(buy_price as decimal(38,9)) as buy_price,
       upper(buy_currency) as buy_currency,
       quantity,
       case when category is null then null else array_to_string(list_transform(
           range(1, length(category) + 1),
           lambda i: case when i = 1 or regexp_matches(substring(category, i - 1, 1), '[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]')
                     then upper(substring(category, i, 1)) else lower(substring(category, i, 1)) end), '') end as category,
       purchase_channel, last_updated
from assets_history
