-- Distinct lot-history rows that occur more than once.
select asset_id, item_id, buy_date, buy_price, buy_currency, quantity, category, purchase_channel,
       last_updated, count(*) as copies
from assets_history
group by all
having count(*) > 1
