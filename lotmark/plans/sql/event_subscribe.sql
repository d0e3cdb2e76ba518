-- Records of the three event topics above the offsets received before the subscription began.
with events as (select * from topic_records where regexp_full_match(
         topic_partition, '(db-inventory-events|market-price-events|exchange-rate-events)-[0-9]+')),
latest as (select topic_partition, max(msg_offset) as latest from events
           where received_at < timestamp '2026-12-15 00:00:00' group by topic_partition)
select e.* from events e left join latest using (topic_partition)
where latest is null or msg_offset > latest
qualify row_number() over (partition by topic_partition, msg_offset
                           order by received_at, batch_id, "value" nulls last) = 1
