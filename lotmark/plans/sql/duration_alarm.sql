-- Longest invocation per known job and 5-minute period against its threshold.
select job, to_timestamp(k * 300) as window_start, to_timestamp(k * 300 + 300) as window_end,
       max(duration_ms) as max_ms,
       max(duration_ms) >= case job when 'producer' then 48000 else 24000 end as breached
from (select job, duration_ms, cast(floor(epoch(ts) / 300) as bigint) as k from run_metrics
      where duration_ms is not null and job in ('producer', 'consumer'))
group by job, k
