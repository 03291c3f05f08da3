SELECT partition_id, message_offset, try(decode(message_value)) AS json_str FROM ride_messages
