SELECT id, car_package AS as_new_column,
    coalesce(car_benefit, car_package) AS if_target_null,
    coalesce(car_package, car_benefit) AS if_source_set,
    if(car_package <> 0 AND coalesce(car_benefit, 0) = 0, car_package, car_benefit) AS if_target_zero
FROM hr_contracts
