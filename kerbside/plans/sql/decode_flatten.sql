SELECT * EXCLUDE (partition_id, message_offset, message_ts) FROM message_fields
