SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour, action, count(*) AS events,
       sum(value) AS value_sum
FROM clicks GROUP BY 1, 2
