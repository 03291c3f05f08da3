SELECT ride_id, price, price_bucket FROM enriched
