SELECT * FROM stream_silver
