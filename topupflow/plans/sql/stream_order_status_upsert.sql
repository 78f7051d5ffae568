SELECT request_id, message_id, receive_notify_time AS end_stamp, bussiness_rst AS result_code, fee, province, notifications
FROM latest_live
