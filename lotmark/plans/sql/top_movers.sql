-- Over: item_daily_close
-- The ten largest gains over the last seven days.
with closes as (select item_id, day, close_price, max(day) over () as last_day from item_daily_close where close_price is not null),
earlier as (select item_id, max(day) as ref_day, arg_max(close_price, day) as ref_close
            from closes where day <= last_day - 7 group by item_id)
select row_number() over (order by change desc, item_id) as rank, * from (
    select item_id, ref_day, ref_close, close_price, cast(close_price as double) / cast(ref_close as double) - 1 as change
    from closes join earlier using (item_id) where day = last_day and ref_close <> 0)
qualify rank <= 10
