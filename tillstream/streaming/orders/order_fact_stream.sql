SELECT id, province_id, order_status, user_id, final_total_amount, benefit_reduce_amount, original_total_amount,
    feight_fee, expire_time, create_time, operate_time, dt AS create_date, strftime(created_at, '%H') AS create_hour,
    if_first_order, province_name, province_area_code, province_iso_code, province_iso_3166_2, user_age_group,
    user_gender
FROM order_facts
