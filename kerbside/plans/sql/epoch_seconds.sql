SELECT ride_id, floor(epoch(start_time_ts))::BIGINT AS start_epoch,
    floor(epoch(end_time_ts))::BIGINT AS end_epoch
FROM bronze
