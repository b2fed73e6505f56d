"""DataFrame-to-DataFrame operators over statement lines and the ledger."""
