-- Acquisition flags per order, company-wide and per chain, fiscal 2023.
SELECT transaction_id, order_date AS transaction_date,
       max(new_co_all_flg) AS new_co_all,
       max(new_co_online_flg) AS new_co_online,
       max(lapsed_co_all_flg) AS reactivated_co_all,
       max(lapsed_co_online_flg) AS reactivated_co_online,
       max(repeat_co_all_flg) AS repeat_co_all,
       max(repeat_co_online_flg) AS repeat_co_online,
       max(CASE WHEN chain_number = 4 THEN new_chain_all_flg END) AS new_c4_all,
       max(CASE WHEN chain_number = 4 THEN new_chain_online_flg END) AS new_c4_online,
       max(CASE WHEN chain_number = 4 THEN lapsed_chain_all_flg END) AS reactivated_c4_all,
       max(CASE WHEN chain_number = 4 THEN lapsed_chain_online_flg END) AS reactivated_c4_online,
       max(CASE WHEN chain_number = 4 THEN repeat_chain_all_flg END) AS repeat_c4_all,
       max(CASE WHEN chain_number = 4 THEN repeat_chain_online_flg END) AS repeat_c4_online,
       max(CASE WHEN chain_number = 5 THEN new_chain_all_flg END) AS new_c5_all,
       max(CASE WHEN chain_number = 5 THEN new_chain_online_flg END) AS new_c5_online,
       max(CASE WHEN chain_number = 5 THEN lapsed_chain_all_flg END) AS reactivated_c5_all,
       max(CASE WHEN chain_number = 5 THEN lapsed_chain_online_flg END) AS reactivated_c5_online,
       max(CASE WHEN chain_number = 5 THEN repeat_chain_all_flg END) AS repeat_c5_all,
       max(CASE WHEN chain_number = 5 THEN repeat_chain_online_flg END) AS repeat_c5_online,
       max(CASE WHEN chain_number = 9 THEN new_chain_all_flg END) AS new_c9_all,
       max(CASE WHEN chain_number = 9 THEN new_chain_online_flg END) AS new_c9_online,
       max(CASE WHEN chain_number = 9 THEN lapsed_chain_all_flg END) AS reactivated_c9_all,
       max(CASE WHEN chain_number = 9 THEN lapsed_chain_online_flg END) AS reactivated_c9_online,
       max(CASE WHEN chain_number = 9 THEN repeat_chain_all_flg END) AS repeat_c9_all,
       max(CASE WHEN chain_number = 9 THEN repeat_chain_online_flg END) AS repeat_c9_online,
       max(CASE WHEN chain_number = 11 THEN new_chain_all_flg END) AS new_c11_all,
       max(CASE WHEN chain_number = 11 THEN new_chain_online_flg END) AS new_c11_online,
       max(CASE WHEN chain_number = 11 THEN lapsed_chain_all_flg END) AS reactivated_c11_all,
       max(CASE WHEN chain_number = 11 THEN lapsed_chain_online_flg END) AS reactivated_c11_online,
       max(CASE WHEN chain_number = 11 THEN repeat_chain_all_flg END) AS repeat_c11_all,
       max(CASE WHEN chain_number = 11 THEN repeat_chain_online_flg END) AS repeat_c11_online,
       max(CASE WHEN chain_number = 13 THEN new_chain_all_flg END) AS new_c13_all,
       max(CASE WHEN chain_number = 13 THEN new_chain_online_flg END) AS new_c13_online,
       max(CASE WHEN chain_number = 13 THEN lapsed_chain_all_flg END) AS reactivated_c13_all,
       max(CASE WHEN chain_number = 13 THEN lapsed_chain_online_flg END) AS reactivated_c13_online,
       max(CASE WHEN chain_number = 13 THEN repeat_chain_all_flg END) AS repeat_c13_all,
       max(CASE WHEN chain_number = 13 THEN repeat_chain_online_flg END) AS repeat_c13_online
FROM order_marketing
WHERE chain_number IS NOT NULL AND order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27'
  AND transaction_id IN (SELECT CAST(web_ord_num AS VARCHAR) FROM order_header
                         WHERE order_date BETWEEN DATE '2023-01-29' AND DATE '2024-01-27')
GROUP BY transaction_id, order_date
