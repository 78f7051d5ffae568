WITH named AS (
    SELECT l.day, coalesce(u.name, l.province) AS province, l.amount
    FROM live l LEFT JOIN updates u ON u.code = l.province_code AND u.effective_at <= l.start_time
    QUALIFY row_number() OVER (PARTITION BY l.message_id ORDER BY u.effective_at DESC, u.update_no DESC) = 1
)
SELECT day, province, count(*) AS orders, sum(amount) AS amount FROM named GROUP BY day, province
