-- The rewards table holds reward_balances exactly, in the wider money type.
SELECT CustomerCardNo, CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(total_rewards AS DECIMAL(18,2)) AS total_rewards
FROM reward_balances
