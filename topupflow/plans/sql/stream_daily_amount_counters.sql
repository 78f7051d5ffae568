SELECT day, sum(trunc(amount))::BIGINT AS amount FROM live GROUP BY day
