SELECT topic, partition_id, message_offset FROM ride_messages
