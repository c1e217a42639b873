SELECT row_id, nullif(try_cast(COLUMNS('_7_day_avg') AS DOUBLE), 'NaN'::DOUBLE) FROM hhs_feed
