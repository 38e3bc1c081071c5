WITH ${valid_bars}
SELECT scenario_id, 8::BIGINT AS line_count FROM scenarios WHERE trading_window > 0 AND EXISTS (FROM bars)
