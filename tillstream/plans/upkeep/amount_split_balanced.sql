SELECT id AS order_detail_id, order_id, gross, running_gross, final_detail_amount, took_remainder
FROM shares WHERE split = 'balanced'
