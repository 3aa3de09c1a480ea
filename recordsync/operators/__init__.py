"""DataFrame operators: ranges, extract, load and ledger, bulk responses, change
feeds, hierarchies, profiles, relations and the win model."""
