-- Over: lot_version_history
-- Attributes that differ between consecutive versions.
select * exclude (changed) from (
select asset_id, version, 'item_id' as column_name, cast(lag(item_id) over lot as varchar) as old_value, cast(item_id as varchar) as new_value, valid_from as changed_at,
       item_id is distinct from lag(item_id) over lot and version > 1 as changed from lot_version_history window lot as (partition by asset_id order by version)
union all
select asset_id, version, 'buy_date' as column_name, cast(lag(buy_date) over lot as varchar) as old_value, cast(buy_date as varchar) as new_value, valid_from as changed_at,
       buy_date is distinct from lag(buy_date) over lot and version > 1 as changed from lot_version_history window lot as (partition by asset_id order by version)
union all
select asset_id, version, 'buy_price' as column_name, cast(lag(buy_price) over lot as varchar) as old_value, cast(buy_price as varchar) as new_value, valid_from as changed_at,
       buy_price is distinct from lag(buy_price) over lot and version > 1 as changed from lot_version_history window lot as (partition by asset_id order by version)
union all
select asset_id, version, 'buy_currency' as column_name, cast(lag(buy_currency) over lot as varchar) as old_value, cast(buy_currency as varchar) as new_value, valid_from as changed_at,
       buy_currency is distinct from lag(buy_currency) over lot and version > 1 as changed from lot_version_history window lot as (partition by asset_id order by version)
union all
select asset_id, version, 'quantity' as column_name, cast(lag(quantity) over lot as varchar) as old_value, cast(quantity as varchar) as new_value, valid_from as changed_at,
       quantity is distinct from lag(quantity) over lot and version > 1 as changed from lot_version_history window lot as (partition by asset_id order by version)
union all
select asset_id, version, 'category' as column_name, cast(lag(category) over lot as varchar) as old_value, cast(category as varchar) as new_value, valid_from as changed_at,
       category is distinct from lag(category) over lot and version > 1 as changed from lot_version_history window lot as (partition by asset_id order by version)
union all
select asset_id, version, 'purchase_channel' as column_name, cast(lag(purchase_channel) over lot as varchar) as old_value, cast(purchase_channel as varchar) as new_value, valid_from as changed_at,
       purchase_channel is distinct from lag(purchase_channel) over lot and version > 1 as changed from lot_version_history window lot as (partition by asset_id order by version)
) where changed
