WINDOW of_deposit AS (PARTITION BY run, bank_id ORDER BY $_choice_order),
       of_trace AS (PARTITION BY run, pay_date, trace ORDER BY $_choice_order)
QUALIFY row_number() OVER of_deposit = 1 AND row_number() OVER of_trace = 1
