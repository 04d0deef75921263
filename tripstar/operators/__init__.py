"""DataFrame operators: validation, zone and code lookups, keys, facts and the ledger."""
