SELECT request_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, value FROM request_topic
