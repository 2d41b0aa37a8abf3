$settlement_journal
