"""DataFrame operators: feed parsing, mapping, quarantine, merges, lookups, audits and feed history."""
