-- Route of each raw record by substring of its topic name.
select topic_partition, msg_offset, batch_id,
       case when strpos(topic_partition, 'db-inventory-events') > 0 then 'inventory'
            when strpos(topic_partition, 'market-price-events') > 0 then 'prices'
            when strpos(topic_partition, 'exchange-rate-events') > 0 then 'exchange_rates' end as route
from topic_records
