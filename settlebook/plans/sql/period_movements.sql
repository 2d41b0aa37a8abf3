FROM bank_movements WHERE posted_on >= DATE '2024-01-01'
