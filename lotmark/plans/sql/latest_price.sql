-- Newest staged price per item; ties to the greatest price, nulls last.
select item_id, price_usd, fetched_at as price_fetched_at from (
    select *, row_number() over (partition by item_id
                                 order by fetched_at desc nulls last, price_usd desc nulls last) as rn
    from (select item_id, cast(price_usd as decimal(38,9)) as price_usd, "timestamp" as fetched_at
          from prices_history)
) where rn = 1
