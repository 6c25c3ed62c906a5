SELECT
    translate(contract_addr, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS address_key,
    list(DISTINCT chain ORDER BY chain) AS chains,
    list(DISTINCT contract_addr ORDER BY contract_addr) AS spellings,
    count(*) AS staged_rows, arg_min(chain, id) AS first_chain
FROM stg_reward_tokens
GROUP BY address_key
HAVING count(DISTINCT (chain, contract_addr)) > 1
