-- Invocations slower than the median plus five median deviations of their job.
with timed as (select * from run_metrics where duration_ms is not null),
medians as (select job, quantile_disc(duration_ms, 0.5) as median_ms from timed group by job),
deviations as (select job, median_ms, quantile_disc(abs(duration_ms - median_ms), 0.5) as mad_ms
               from timed join medians using (job) group by all)
select job, ts, duration_ms, median_ms, mad_ms from timed join deviations using (job)
where duration_ms > median_ms + 5 * mad_ms
