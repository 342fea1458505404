SELECT id,
    if(casual_loading > 1, casual_loading * 0.01, casual_loading)::DECIMAL(11, 6) AS casual_loading,
    if(travel_monthly <> 0 AND coalesce(travel_daily, 0) = 0, travel_monthly * 0.04, travel_daily)::DECIMAL(16, 4)
        AS travel_daily
FROM hr_contracts
