SELECT site_id, bool_or(time_average = 'hourly') AS in_hourly, bool_or(time_average = 'daily') AS in_daily
FROM readings
GROUP BY ALL
