-- All lots with their purchase date and what makes them unusable.
select *, case when item_id is null then 'no_item_id' when buy_date is not null and buy_date_parsed is null then 'bad_buy_date' end as issue
from (select *, case when regexp_full_match(buy_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(buy_date as date) end as buy_date_parsed
      from inventory)
