SELECT CustomerCardNo, count(*) AS n_rows,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS sum_amount,
       CAST(sum(total_rewards) AS DECIMAL(20,2)) AS sum_rewards
FROM reward_balances GROUP BY 1 HAVING count(*) > 1
